"""Merkle manifest for a corpus: a root digest that commits to every row, with an inclusion proof per row.

Each source has a Merkle tree over its documents, ordered by ID. The roots of these trees (*subroots*) are the leaves
of a top-level tree, ordered by source name. Given the root, any document can be verified without the rest of the
corpus, and two corpus versions differ only in the subroots of the sources that changed::

    <path>/leaves/               source, doc_id, leaf digest, tree ID and leaf index of each row
    <path>/sources/<tier>/       segments of the per-source trees, as built by ``postorder_log``
    <path>/top/<tier>/           segments of the top-level tree
    <path>/summary.json          root and tree shape; written last, so it serves as the completion marker

Text is read once and never shuffled. No single task holds an entire source or the full set of sources.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)

from shelfwatch.functions.columns import is_true
from shelfwatch.functions.numbers import floor_div
from shelfwatch.llm.postorder_log import TreeShape, compute_root_from_proof
from shelfwatch.operators.joins import lookup_join
from shelfwatch.operators.timeline import Timeline, previous_non_null, sum_before
from shelfwatch.sources.files import Folder
from shelfwatch.sources.workspace import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SUMMARY_FILE = "summary.json"
_DIGEST_BYTES = 64
# When estimating broadcast size, this many bytes of names or digests count as one row.
_ROW_BYTES = 32
# Below this row count, sorting a source is cheaper than computing its split points.
_SHORTEST_CUT = 2_000


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<text>``, or as ``-`` if null."""
    string_cols = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        concat(octet_length(col).cast("string"), lit(":"), col) for col in string_cols
    ]
    return sha2(concat(*[coalesce(field, lit("-")) for field in length_prefixed]), 256)


class Manifest:
    """A Merkle manifest stored in a directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def write(
        self,
        docs: DataFrame,
        fields: Sequence[str] = FIELDS,
        shape: TreeShape = TreeShape(),
    ) -> "Manifest":
        """Write a manifest over the full ``fields`` of every row in ``docs``. The directory must not already have one.

        A null source is treated as a separate source and sorts first, as does a null ``doc_id``. Null and empty fields
        hash differently. Rows with the same source and ID are ordered by leaf digest, and each duplicate row gets its
        own leaf. Other columns are ignored, regardless of name. For empty input, the root is None.
        """
        hashed = docs.select(
            _row_key().alias("key"), leaf_digest(fields).alias("digest")
        )
        rows = materialize(hashed.withColumn("row", monotonically_increasing_id()))
        sources = materialize(
            rows.groupBy(struct("key.source").alias("name")).agg(
                count("*").alias("n_leaves")
            )
        )
        totals = sources.agg(
            count("*"),
            F.sum("n_leaves"),
            F.max("n_leaves"),
            F.sum(octet_length("name.source")),
        )
        n_sources, n_rows, max_leaves, name_bytes = (
            total or 0 for total in totals.first()
        )
        timeline = Timeline.of(
            sources.withColumn("top", isnull("name")), ["top"], ["name"], n_sources
        )
        trees = materialize(timeline.scan(tree=sum_before(lit(1))).rows())
        with_join_key = rows.withColumn("name", struct("key.source"))
        with_tree = lookup_join(
            with_join_key, trees, "name", n_sources + name_bytes // _ROW_BYTES
        )
        leaves = self._store(
            _numbered(with_tree.select("*", "key.*"), n_rows, max_leaves), "leaves"
        )

        subroots = self._build(leaves, "sources", max_leaves, shape)
        top_cols = {
            "index": F.col("tree"),
            "tree": lit(0).cast("long"),
            "n_leaves": lit(n_sources).cast("long"),
        }
        root = self._build(
            subroots.withColumns(top_cols), "top", n_sources, shape
        ).first()
        summary = {
            "root": root and root.digest,
            "fields": list(fields),
            "shape": asdict(shape),
            "most_leaves": {"sources": max_leaves, "top": n_sources},
        }
        Folder(self._spark, self._path).create_text(
            _SUMMARY_FILE, json.dumps(summary, indent=1)
        )
        return self

    @property
    def root(self) -> str | None:
        """The Merkle root of the corpus."""
        return self._summary["root"]

    def subroots(self) -> DataFrame:
        """Return one row per ``source`` with its ``tree`` ID, ``n_leaves`` and ``subroot``."""
        roots = self._shape.roots(
            reduce(DataFrame.union, self._tiers("sources"))
        ).where("is_final")
        sources = (
            self._read("leaves").where(F.col("index") == 0).select("tree", "source")
        )
        return roots.join(sources, "tree").select(
            "source", "tree", "n_leaves", F.col("digest").alias("subroot")
        )

    def log(self) -> DataFrame:
        """Return the nodes of the per-source trees: ``tree``, post-order ``position``, ``level`` and ``digest``."""
        return self._shape.nodes(self._tiers("sources"))

    def proofs(self, condition: Column | None = None) -> DataFrame:
        """Return the ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` of each row.

        ``condition`` is an optional filter on ``doc_id`` and ``source``.
        """
        leaves = self._read("leaves").select("doc_id", "source", "tree", "index")
        return self._proven(leaves if condition is None else leaves.where(condition))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of ``docs``, returning the ``proofs`` columns plus ``folded_root`` and ``verified``.

        Each row uses the proof of the committed row with the same source and ID. If there are several, it uses the
        first identical one, falling back to the first. The root recomputed from the proof and the row's current fields
        matches only if no field has changed. A row whose source and ID were never committed fails verification, and
        all its digests except the root are null.
        """
        input_digest = leaf_digest(self._summary["fields"]).alias("presented")
        leaves = self._read("leaves").withColumn("key", _row_key())
        other_versions = leaves.where("is_other_version").selectExpr(
            "key", "digest AS presented", "index AS own_index"
        )
        requests = (
            docs.select(_row_key().alias("key"), input_digest)
            .join(
                leaves.where("is_first_version").select("key", "tree", "index"),
                "key",
                "left",
            )
            .join(other_versions, ["key", "presented"], "left")
            .select(
                "key.*",
                "presented",
                "tree",
                coalesce("own_index", "index").alias("index"),
            )
        )
        recomputed = (
            self._proven(requests)
            .withColumn("folded_root", compute_root_from_proof("presented", "proof"))
            .drop("presented")
        )
        return recomputed.withColumn(
            "verified", is_true(F.col("folded_root") == F.col("root"))
        )

    def _proven(self, requests: DataFrame) -> DataFrame:
        """Replace each row's ``tree`` and ``index`` with the corresponding leaf, subroot, root and proof."""
        shape = self._shape
        n_sources = self._summary["most_leaves"]["top"]
        top_proofs = shape.prove(
            shape.every_input(shape.with_upper_proofs(self._tiers("top")))
        )
        subroots = top_proofs.selectExpr(
            "index AS tree", "digest AS subroot", "proof AS top_proof"
        )
        estimated_rows = (
            n_sources
            * shape.arity
            * (1 + shape.height(n_sources))
            * _DIGEST_BYTES
            // _ROW_BYTES
        )
        segments = lookup_join(
            shape.with_upper_proofs(self._tiers("sources")),
            subroots,
            "tree",
            estimated_rows,
        )
        segments = segments.withColumn("proof", concat("proof", "top_proof"))
        with_block = requests.withColumn("block", floor_div("index", lit(shape.span)))
        return shape.prove(with_block.join(segments, ["tree", "block"], "left")).select(
            *[name for name in requests.columns if name not in ("tree", "index")],
            F.col("digest").alias("leaf"),
            "subroot",
            lit(self.root).cast("string").alias("root"),
            "proof",
        )

    def _build(
        self, inputs: DataFrame, name: str, max_leaves: int, shape: TreeShape
    ) -> DataFrame:
        """Build and write the trees one tier at a time, and return their roots."""
        final_roots = []
        for tier in range(shape.n_tiers(max_leaves)):
            roots = shape.roots(
                self._store(shape.build_tier(inputs, tier), f"{name}/{tier}")
            )
            final_roots.append(roots.where("is_final"))
            inputs = roots.where("NOT is_final")
        return reduce(DataFrame.union, final_roots)

    def _tiers(self, name: str) -> list[DataFrame]:
        n_tiers = self._shape.n_tiers(self._summary["most_leaves"][name])
        return [self._read(f"{name}/{tier}") for tier in range(n_tiers)]

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self._path}/{name}")
        return self._spark.read.schema(df.schema).parquet(f"{self._path}/{name}")

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/{name}")

    @cached_property
    def _summary(self) -> dict:
        return json.loads(Folder(self._spark, self._path).read_text(_SUMMARY_FILE))

    @property
    def _shape(self) -> TreeShape:
        return TreeShape(**self._summary["shape"])


def _row_key() -> Column:
    """Return a row's composite key. Using a struct makes comparisons null-safe."""
    return struct("doc_id", F.col("source").cast("string").alias("source"))


def _numbered(leaves: DataFrame, n_rows: int, max_leaves: int) -> DataFrame:
    """Add each leaf's ``index`` within its tree, and flag the first leaf of each ID and of each additional version."""
    # There are often fewer sources than partitions, so split any source larger than the average partition.
    split_size = max(
        n_rows / int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _SHORTEST_CUT,
    )
    timeline = Timeline.of(
        leaves, ["tree"], ["doc_id", "digest", "row"], max_leaves, split_size
    )
    scanned = timeline.scan(
        index=sum_before(lit(1)), previous=previous_non_null(struct("doc_id", "digest"))
    ).rows()
    is_first = (F.col("index") == 0) | ~F.col("previous.doc_id").eqNullSafe(
        F.col("doc_id")
    )
    is_other = ~is_first & (F.col("previous.digest") != F.col("digest"))
    version_flags = is_first.alias("is_first_version"), is_other.alias(
        "is_other_version"
    )
    return scanned.select(
        "source", "doc_id", "digest", "tree", "n_leaves", "index", *version_flags
    )
