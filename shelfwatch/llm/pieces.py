"""SentencePiece encoding and decoding using shared-prefix Viterbi. Token ids match the SentencePiece library.

Each task splits its texts into space-prefixed words, sorts the distinct uncached words, and segments them in a single
trie traversal (see ``piece_lattice``). No shuffle is required.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shelfwatch.llm.piece_lattice import MergeLattice, UnigramLattice
from shelfwatch.llm.support.tasks import ship_library, make_text_udf, with_struct_fields
from shelfwatch.llm.support.tokens import TOKEN_IDS_TYPE, WordTokenCache, broadcast_file
from shelfwatch.llm.support.words import Words, get_utf8_buffers

# The character SentencePiece uses to escape spaces in pieces.
SPACE_MARKER = "▁"
ENCODED_TYPE = pa.struct(
    {"token_ids": TOKEN_IDS_TYPE, "n_tokens": pa.int64(), "round_trip": pa.bool_()}
)

_LATTICES = {TrainerSpec.UNIGRAM: UnigramLattice, TrainerSpec.BPE: MergeLattice}
# These limits keep worker memory within about 250 MB.
_SLICE_BYTES = 3 << 20
_CACHE_BYTES = 24 << 20
_DECODE_BATCH_ROWS = 64
_Piece = ModelProto.SentencePiece


def encode_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text", round_trip: bool = True
) -> DataFrame:
    """Tokenize each text and add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the input).

    The round trip fails if the model normalizes the text or cannot represent a character, or if the text contains
    U+2581, which decodes to a space. With ``round_trip=False``, decoding is skipped and that column is omitted.

    Null text is treated as empty and produces no ids. Each input row yields one output row, with no truncation or
    deduplication, so empty input gives empty output. Existing columns with the same names are overwritten.
    """
    definition = broadcast_file(docs.sparkSession, model_path)
    fields = ENCODED_TYPE if round_trip else pa.struct(list(ENCODED_TYPE)[:-1])

    def encode(texts: pa.Array) -> pa.Array:
        model = _worker_model(definition.value)
        ids = model.encode(texts)
        checks = [pc.equal(model.decode(ids), texts)] if round_trip else []
        return pa.StructArray.from_arrays(
            [ids, ids.value_lengths().cast(pa.int64()), *checks], fields=list(fields)
        )

    return with_struct_fields(
        docs,
        make_text_udf(docs.sparkSession, encode, fields, _SLICE_BYTES)(text_col),
        fields,
    )


def decode_pieces(
    df: DataFrame, model_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into a ``text`` column, overwriting it if it exists.

    A null array decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids decode to the
    model's unknown-token text. Byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    ship_library(df.sparkSession)
    definition = broadcast_file(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _worker_model(definition.value).decode(ids)

    return df.withColumn(
        "text", decode(coalesce(token_ids_col, array().cast("array<int>")))
    )


class PieceModel:
    """A unigram or BPE model whose pieces do not cross word boundaries. User-defined pieces are not supported."""

    def __init__(self, definition: bytes) -> None:
        model = ModelProto.FromString(definition)
        _check_supported(model)
        normalizer_spec = model.normalizer_spec
        needs_normalizer = (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        )
        self._normalizer = (
            SentencePieceProcessor(model_proto=definition) if needs_normalizer else None
        )
        self._adds_space = normalizer_spec.add_dummy_prefix

        pieces = list(enumerate(model.pieces))
        self._ids = {
            piece.piece: piece_id
            for piece_id, piece in pieces
            if piece.type == _Piece.NORMAL
        }
        self._byte_ids = {
            _parse_byte_piece(piece): piece_id
            for piece_id, piece in pieces
            if piece.type == _Piece.BYTE
        }
        self._unknown_id = next(
            piece_id for piece_id, piece in pieces if piece.type == _Piece.UNKNOWN
        )
        self._cuts_lines = bool(self._byte_ids) and not any(
            "\n" in piece for piece in self._ids
        )
        scores = {
            piece: model.pieces[piece_id].score for piece, piece_id in self._ids.items()
        }
        self._lattice = _LATTICES[model.trainer_spec.model_type](scores)
        self._memo = WordTokenCache(
            lambda words: map(
                self._ids_of, self._lattice.segment(map(_escape_spaces, words))
            ),
            _CACHE_BYTES,
        )

        # The second half of the surface table is for a text's first piece and omits the dummy prefix added by encoding.
        surfaces = [
            _surface(piece, model.trainer_spec.unk_surface) for piece in model.pieces
        ]
        first_surfaces = [
            surfaces[i][self._adds_space and piece.piece.startswith(SPACE_MARKER) :]
            for i, piece in pieces
        ]
        self._surfaces = pa.array(surfaces + first_surfaces, pa.large_binary())
        self._is_visible = np.array(
            [piece.type != _Piece.CONTROL for piece in model.pieces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = get_utf8_buffers(self._normalize(texts))
        is_word_start = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        if self._cuts_lines:
            is_word_start |= data[1:] == ord("\n")
        return self._memo.encode(
            Words.cut(data, offsets, np.flatnonzero(is_word_start) + 1)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        starts = range(0, max(len(id_lists), 1), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [
                self._decode_rows(id_lists.slice(start, _DECODE_BATCH_ROWS))
                for start in starts
            ]
        )

    def _decode_rows(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self._is_visible)
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        row_offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        visible_indices = np.flatnonzero(np.append(self._is_visible[ids], True))
        first_visible = visible_indices[
            np.searchsorted(visible_indices, row_offsets[:-1])
        ]
        ids[first_visible[first_visible < row_offsets[1:]]] += vocab_size
        data, byte_offsets = get_utf8_buffers(self._surfaces.take(ids))
        row_buffers = np.split(data, byte_offsets[row_offsets])[1:-1]
        return pa.array(
            [buffer.tobytes().decode(errors="replace") for buffer in row_buffers],
            pa.string(),
        )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization, then replace space markers with plain spaces."""
        if self._normalizer:
            texts = pa.array(
                [self._normalizer.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
        elif self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARKER, " ")

    def _ids_of(self, pieces: list[str]) -> list[int]:
        """Map a word's pieces to ids. Unknown characters use byte fallback if available, or one unknown id per run."""
        ids: list[int] = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids


@lru_cache(maxsize=1)
def _worker_model(definition: bytes) -> PieceModel:
    return PieceModel(definition)


def _check_supported(model: ModelProto) -> None:
    if (
        model.trainer_spec.model_type not in _LATTICES
        or not model.normalizer_spec.escape_whitespaces
    ):
        raise ValueError(
            "Only unigram and byte-pair models that mark spaces are supported"
        )
    for piece in model.pieces:
        if piece.type in (
            _Piece.USER_DEFINED,
            _Piece.UNUSED,
        ) or SPACE_MARKER in piece.piece.lstrip(SPACE_MARKER):
            raise ValueError(
                f"The piece {piece.piece!r} is user-defined, unused or spans words"
            )


def _escape_spaces(word: str) -> str:
    return word.replace(" ", SPACE_MARKER)


def _parse_byte_piece(piece: _Piece) -> int:
    """Parse a byte piece such as ``<0x0A>`` into its integer value."""
    return int(piece.piece[1:-1], 16)


def _surface(piece: _Piece, unk_surface: str) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([_parse_byte_piece(piece)])
    return (
        {_Piece.CONTROL: "", _Piece.UNKNOWN: unk_surface}
        .get(piece.type, piece.piece.replace(SPACE_MARKER, " "))
        .encode()
    )
