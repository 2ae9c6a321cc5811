"""Store a corpus as a single stream of token ids, ordered by ``doc_id`` and split into entropy-coded segments.

A store is a folder of two Parquet tables, so Spark's commit protocol handles executor loss on any file system:

* ``segments`` has one row per segment: its ``rans``-encoded ``data``, the ids and lengths of its documents, the
  partition that wrote it (``part``) and its ``offset`` in that partition's stream.
* ``parts`` has each partition's start offset in the global stream. It is written last, and the store cannot be read
  without it.

The texts are shuffled once and tokenized once. Each segment has a frequency table built from its own token ids.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from shelfwatch.llm import rans
from shelfwatch.llm.support.tasks import map_batches, iter_slices, sanitize_text
from shelfwatch.llm.support.tokens import (
    TOKEN_IDS_TYPE,
    TOKENIZER_SLICE_BYTES,
    broadcast_file,
    worker_tokenizer,
)
from shelfwatch.llm.support.words import lengths_to_offsets
from shelfwatch.operators.joins import lookup_join

_SEGMENT_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "data": pa.binary(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)
# Rows are megabytes in size and already compressed. Small row groups limit writer and reader memory usage.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``, which must be on storage shared by all nodes."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        segment_bytes: int = TOKENIZER_SLICE_BYTES,
    ) -> "TokenStore":
        """Write the token ids of each full ``text``, followed by ``end_id``. Never overwrites an existing store.

        Each segment covers about ``segment_bytes`` of text, and documents never span segments. A null or empty
        text is stored as just ``end_id``. Rows with duplicate ``doc_id`` values are all kept, ordered by text hash,
        and null ids sort last. Other columns are ignored. Empty input produces an empty store.
        """
        definition = broadcast_file(self.spark, tokenizer_path)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            offset = 0
            for doc_ids, texts in _split_into_segments(batches, segment_bytes):
                segment = _build_segment(
                    doc_ids, worker_tokenizer(definition.value).encode(texts), end_id
                )
                yield pa.RecordBatch.from_pylist(
                    [{"offset": offset, **segment}], _SEGMENT_SCHEMA
                )
                offset += segment["n_ids"]

        order = [col("doc_id").asc_nulls_last(), xxhash64("text")]
        texts = docs.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        segments = map_batches(
            texts.repartitionByRange(*order).sortWithinPartitions(*order),
            encode,
            _SEGMENT_SCHEMA,
        )
        writer = segments.withColumn("part", spark_partition_id()).write.options(
            **_PARQUET_OPTIONS
        )
        writer.parquet(f"{self.path}/segments")

        # The unpartitioned window is safe because it has only one row per write task.
        totals_df = (
            self._table("segments").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
        )
        part_start = F.sum("n_ids").over(Window.orderBy("part")) - col("n_ids")
        totals_df.select("part", part_start.alias("part_start")).write.parquet(
            f"{self.path}/parts"
        )
        return self

    def read(
        self, id_range: tuple[int, int] | None = None, with_ids: bool = True
    ) -> DataFrame:
        """Decode and verify documents, returning ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``token_ids``.

        ``start`` is the document's offset in the global token stream. The count, checksum and token ids include the
        end id. If an inclusive ``id_range`` is given, only the blocks containing those documents are decoded.
        """
        parts = self._table("parts")
        segments = self._table("segments")
        if id_range:
            segments = segments.where(
                (col("last_doc_id") >= id_range[0])
                & (col("first_doc_id") <= id_range[1])
            )
        joined_df = lookup_join(segments, parts, "part", parts.count()).select(
            (col("part_start") + col("offset")).alias("start"),
            "doc_ids",
            "lengths",
            "data",
        )
        schema = (
            _DOCUMENT_SCHEMA.append(pa.field("token_ids", TOKEN_IDS_TYPE))
            if with_ids
            else _DOCUMENT_SCHEMA
        )

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, doc_ids, lengths, data in zip(*batch.columns, strict=True):
                    offsets = lengths_to_offsets(lengths.values.to_numpy())
                    columns = _extract_documents(
                        rans.Segment(data.as_py()),
                        start.as_py(),
                        doc_ids.values,
                        offsets,
                        id_range,
                    )
                    yield pa.record_batch(columns[: len(schema)], schema)

        return map_batches(joined_df, decode, schema)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield the document ids and texts for each segment."""
    for batch in batches:
        start = 0
        for texts in iter_slices(batch["text"], max_bytes):
            yield batch["doc_id"].slice(start, len(texts)), texts
            start += len(texts)


def _build_segment(doc_ids: pa.Array, tokens: pa.ListArray, end_id: int) -> dict:
    offsets = tokens.offsets.to_numpy()
    token_ids = np.insert(tokens.values.to_numpy(), offsets[1:], end_id)
    return {
        "n_ids": len(token_ids),
        "first_doc_id": pc.min(doc_ids).as_py(),
        "last_doc_id": pc.max(doc_ids).as_py(),
        "doc_ids": doc_ids.to_pylist(),
        "lengths": (np.diff(offsets) + 1).tolist(),
        "data": rans.compress(token_ids),
    }


def _extract_documents(
    segment: rans.Segment,
    segment_start: int,
    doc_ids: pa.Array,
    offsets: np.ndarray,
    id_range: tuple[int, int] | None,
) -> list:
    """Decode a segment's documents into output columns, optionally filtered by ``id_range``."""
    if id_range:
        non_null_ids = doc_ids.drop_null().to_numpy()
        start_index = np.searchsorted(non_null_ids, id_range[0])
        end_index = max(
            start_index, np.searchsorted(non_null_ids, id_range[1], "right")
        )
        doc_ids = doc_ids[start_index:end_index]
        offsets = offsets[start_index : end_index + 1]
    token_ids = segment.read(offsets[0], offsets[-1])
    relative_offsets = offsets - offsets[0]
    checksums = [
        rans.checksum(token_ids[start:end]) for start, end in pairwise(relative_offsets)
    ]
    token_lists = pa.ListArray.from_arrays(
        pa.array(relative_offsets, pa.int32()), token_ids.view("<i4")
    )
    return [
        doc_ids,
        segment_start + offsets[:-1],
        np.diff(offsets),
        checksums,
        token_lists,
    ]
