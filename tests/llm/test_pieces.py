"""Test SentencePiece encoding and decoding against the reference library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shelfwatch.llm.piece_lattice import UnigramLattice
from shelfwatch.llm.pieces import SPACE_MARKER, PieceModel, decode_pieces, encode_pieces
from shelfwatch.llm.queries import PIECE_MODEL
from shelfwatch.llm.support.tokens import get_tokenizer_path
from tests.llm.corpora import to_sorted_tuples, make_edge_case_rows

Piece = ModelProto.SentencePiece


def generate_random_model(model_type: int, seed: int) -> ModelProto:
    """Build a random model over a two-letter alphabet. Merge priorities may tie and need not follow a training order."""
    rng, model = random.Random(seed), ModelProto()
    model.trainer_spec.model_type = model_type
    model.normalizer_spec.add_dummy_prefix = seed % 2 == 0
    model.normalizer_spec.remove_extra_whitespaces = seed % 3 == 0
    model.pieces.add(piece="<unk>", type=Piece.UNKNOWN)
    random_pieces = {
        rng.choice(["", "", SPACE_MARKER])
        + "".join(rng.choices("ab", k=rng.randint(1, 5)))
        for _ in range(40)
    }
    for piece in sorted({"a", "b", SPACE_MARKER} | random_pieces):
        model.pieces.add(
            piece=piece,
            score=-rng.randint(1, 9 if model_type == TrainerSpec.BPE else 999) / 64,
        )
    return model


def assert_matches_sentencepiece(model_proto: bytes, texts: list[str]) -> None:
    model = PieceModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference.encode, texts))
    assert model.decode(ids).to_pylist() == list(map(reference.decode, ids.to_pylist()))


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("seed", range(6))
def test_random_vocabularies_match_sentencepiece(kind, seed):
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("aaaabbbb  ?\n", k=rng.randint(0, 40))) for _ in range(200)
    ]
    assert_matches_sentencepiece(
        generate_random_model(kind, seed).SerializeToString(), texts
    )


def test_pretrained_model_matches_sentencepiece_on_mixed_scripts_and_whitespace():
    path = get_tokenizer_path(PIECE_MODEL)
    rng = random.Random(0)
    reference = SentencePieceProcessor(model_file=path)
    fragments = [reference.id_to_piece(token_id) for token_id in range(len(reference))]
    fragments += [" ", "  ", " " * 19, "\n", "\r\n", "\t", "🫠", "\x00", "ﬁ"] * 1000
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(500)]
    assert_matches_sentencepiece(Path(path).read_bytes(), texts)


@given(st.lists(st.text("abc", min_size=1, max_size=6), unique=True).map(sorted))
def test_each_trie_node_is_scored_once(words):
    class CountingLattice(UnigramLattice):
        steps = 0

        def _extend(self, forward, pieces):
            self.steps += 1
            return super()._extend(forward, pieces)

    lattice = CountingLattice({"a": -2.0, "b": -2.0, "ab": -3.0})
    assert ["".join(pieces) for pieces in lattice.segment(words)] == words
    assert lattice.steps == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


@pytest.mark.parametrize(
    ("piece", "kind"),
    [(f"a{SPACE_MARKER}b", Piece.NORMAL), ("<tag>", Piece.USER_DEFINED)],
)
def test_rejects_models_with_unsupported_pieces(piece, kind):
    model = generate_random_model(TrainerSpec.BPE, 0)
    model.pieces.add(piece=piece, type=kind)
    with pytest.raises(ValueError, match="spans words"):
        PieceModel(model.SerializeToString())


def test_edge_case_rows_round_trip(odd_docs):
    path = get_tokenizer_path(PIECE_MODEL)
    reference = SentencePieceProcessor(model_file=path)
    decoded_df = decode_pieces(encode_pieces(odd_docs, path).drop("text"), path)
    texts = [(doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()]
    expected = [
        (doc_id, text, ids := reference.encode(text), len(ids), True, "mine")
        for doc_id, text in texts
    ]
    columns = ["doc_id", "text", "token_ids", "n_tokens", "round_trip", "size"]
    assert to_sorted_tuples(decoded_df.select(columns)) == to_sorted_tuples(expected)


def test_literal_space_marker_fails_round_trip_check(spark):
    encoded_df = encode_pieces(
        spark.sql(f"SELECT 'a{SPACE_MARKER}b' AS text"), get_tokenizer_path(PIECE_MODEL)
    )
    assert encoded_df.first().round_trip is False


def test_decodes_null_special_and_invalid_token_ids(spark):
    id_sequences = [None, [], [1, 272, 272, 2], [272, None, -1, 10**6], [3 + 0xFF, 272]]
    df = spark.createDataFrame(
        list(enumerate(id_sequences)), "number int, token_ids array<int>"
    )
    texts = [
        row.text
        for row in sorted(decode_pieces(df, get_tokenizer_path(PIECE_MODEL)).collect())
    ]
    assert texts == ["", "", "the the", "the" + " ⁇ " * 3, "� the"]


def test_empty_input(no_docs):
    path = get_tokenizer_path(PIECE_MODEL)
    assert decode_pieces(encode_pieces(no_docs, path), path).collect() == []
