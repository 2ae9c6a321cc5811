"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import math
import random
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import jaccard_join as join_module
from shelfwatch.llm.jaccard_join import BlockLimits, drop_near_duplicates, jaccard_join
from shelfwatch.llm.minhash import VALUE, Similarity
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = words_of(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / max(len(left) + len(right) - intersection_size, 1)


def brute_force_jaccard_join(
    rows: list[tuple], similarity: Similarity = Similarity()
) -> list[tuple]:
    """Return each row's ID, cluster ID and link count by comparing all pairs."""
    shingle_sets = [shingles(row[1], similarity.width) for row in rows]
    clusters = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        if jaccard(shingle_sets[left], shingle_sets[right]) >= similarity.threshold:
            n_links[left] += 1
            n_links[right] += 1
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    cluster_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return to_sorted_tuples(
        zip([row[0] for row in rows], cluster_ids, n_links, strict=True)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Rows with borderline near-duplicates, exact duplicates, a transitive chain, a shared passage and short texts."""
    rng = random.Random(1)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    unique_words = [f"w{i}" for i in range(300)]
    texts = [replace_random_words(rng, base, rng.randint(0, 3)) for _ in range(70)]
    texts += [
        " ".join(unique_words[start : start + 94])
        for start in (*range(0, 101, 10), 111)
    ]
    texts += [f"{passage}\n{generate_text(rng, rng.randint(4, 40))}" for _ in range(40)]
    texts += [generate_text(rng, rng.randint(1, 80)) for _ in range(30)] + [
        "two words",
        "two  words",
        "two words more",
    ] * 2
    return (
        list(zip(rng.sample(range(100, 1000), len(texts)), texts, strict=True))
        + make_edge_case_rows()
    )


@pytest.fixture
def tiles(monkeypatch) -> list:
    """Capture the tile DataFrames created during a join."""
    captured, make_tiles = [], join_module._tiles
    monkeypatch.setattr(
        join_module,
        "_tiles",
        lambda *args: captured.append(make_tiles(*args)) or captured[-1],
    )
    return captured


def test_links_and_clusters_match_brute_force(spark, rows):
    joined_rows = jaccard_join(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert to_sorted_tuples(row[:3] for row in joined_rows) == brute_force_jaccard_join(
        rows
    )
    assert to_sorted_tuples(
        (row.doc_id, row.text_id) for row in joined_rows if row.doc_id in (2, 6)
    ) == [(2, 2), (6, 5), (6, 6)]


def test_matches_brute_force_with_small_tiles_custom_settings_and_shuffle_joins(
    strained_spark, rows
):
    similarity = Similarity(width=3, threshold=0.7, rows=3)
    joined_df = jaccard_join(
        create_documents_df(strained_spark, rows),
        similarity,
        BlockLimits(texts=8, bytes=5000),
    )
    assert to_sorted_tuples(joined_df.drop("text_id")) == brute_force_jaccard_join(
        rows, similarity
    )


def test_deduplication_keeps_one_row_per_cluster(spark, rows):
    null_id_rows = [(None, "no id"), (None, "no id"), (None, "no  id")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows + null_id_rows))
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    cluster_ids = {
        cluster_id for _, cluster_id, _ in brute_force_jaccard_join(rows)
    } - {None}
    assert to_sorted_tuples(
        [row.doc_id] for row in deduplicated_rows
    ) == to_sorted_tuples([doc_id] for doc_id in [*cluster_ids, None, None, None])
    assert set(deduplicated_rows) <= set(docs_df.collect())


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark, tiles):
    rng = random.Random(0)
    base = generate_text(rng, 300)
    # The outlier is the first 260 words of the base text: too few to join the clique, but enough to link to it.
    rows = list(
        enumerate(
            [replace_random_words(rng, base, 1) for _ in range(3000)]
            + [" ".join(words_of(base)[:260])]
        )
    )
    joined_df = jaccard_join(
        create_documents_df(spark, rows), blocks=BlockLimits(texts=100)
    )
    assert to_sorted_tuples(joined_df.select("class_id", "n_links").distinct()) == [
        (0, 3000)
    ]
    assert all(tile_df.where("left_block > 0").isEmpty() for tile_df in tiles)


def test_texts_that_only_share_a_passage_are_not_paired(spark, tiles):
    rng = random.Random(0)
    passage = generate_text(rng, 84)
    texts_with_passage = [
        f"{passage}\n{generate_text(rng, rng.randint(21, 60))}" for _ in range(2000)
    ]
    # The passage has 80 shingles, so 20 extra words put the similarity exactly at the threshold and 21 put it below.
    linked_texts = [
        passage,
        f"{passage}\n{generate_text(rng, 20)}",
        f"{texts_with_passage[0]} more",
    ]
    joined_df = jaccard_join(
        create_documents_df(spark, list(enumerate(linked_texts + texts_with_passage))),
        blocks=BlockLimits(texts=16),
    )
    linked_df = joined_df.where("n_links > 0").drop("text_id")
    assert to_sorted_tuples(linked_df) == [(0, 0, 1), (1, 0, 1), (2, 2, 1), (3, 2, 1)]
    assert sum(tile_df.count() for tile_df in tiles) < 4000


def test_templated_pages_are_compared_once_without_missing_links(spark, tiles):
    rng = random.Random(0)
    template = generate_text(rng, 150)
    pages = [replace_random_words(rng, template, 3) for _ in range(1000)]
    # Add exact duplicates and further-edited copies of a few pages.
    rows = list(
        enumerate(
            pages
            + pages[:5]
            + [
                f"{replace_random_words(rng, page, 1)} {generate_text(rng, 20)}"
                for page in pages[:5]
            ]
        )
    )
    actual = to_sorted_tuples(
        jaccard_join(
            create_documents_df(spark, rows), blocks=BlockLimits(texts=64)
        ).drop("text_id")
    )
    assert (
        actual == brute_force_jaccard_join(rows)
        and 50 < sum(n_links > 0 for *_, n_links in actual) < 950
    )
    assert sum(tile_df.count() for tile_df in tiles) < 6 * len(rows)


def test_progressively_edited_texts_stay_linked_to_template_cluster(spark):
    rng = random.Random(1)
    template = generate_text(rng, 150)
    revisions = list(
        accumulate(
            range(12),
            lambda text, _: replace_random_words(rng, text, 2),
            initial=template,
        )
    )
    rows = list(
        enumerate(
            [replace_random_words(rng, template, rng.randint(1, 4)) for _ in range(200)]
            + revisions
        )
    )
    assert to_sorted_tuples(
        jaccard_join(
            create_documents_df(spark, rows), blocks=BlockLimits(texts=8)
        ).drop("text_id")
    ) == brute_force_jaccard_join(rows)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_all_pairs_near_consensus_meet_threshold(threshold):
    rng = random.Random(0)
    base = generate_text(rng, 200)
    edit_limit = round(20 * (1 - threshold))
    texts = [
        f"{replace_random_words(rng, base, rng.randrange(edit_limit))} {generate_text(rng, rng.randrange(6 * edit_limit))}"
        for _ in range(150)
    ]
    is_near = Similarity(threshold=threshold).near_consensus(
        pa.array(texts), np.arange(150) < 15
    )
    shingle_sets = [shingles(text) for text in np.array(texts)[is_near]]
    assert 5 < len(shingle_sets) < 150
    assert (
        threshold
        <= min(jaccard(*pair) for pair in combinations(shingle_sets, 2))
        < threshold + 0.03
    )


def test_handles_empty_input(no_docs):
    assert jaccard_join(no_docs).collect() == []


def test_signature_match_rate_estimates_jaccard_similarity():
    rng = random.Random(0)
    pairs = [
        (text := generate_text(rng, 2000), replace_random_words(rng, text, n_edits))
        for n_edits in range(5, 400, 10)
    ]
    signatures = (
        Similarity()
        .signatures(pa.array([text for pair in pairs for text in pair]))
        .to_pylist()
    )
    hashes = np.frombuffer(b"".join(signatures), VALUE).reshape(len(pairs), 2, -1)
    exact = np.array([jaccard(*map(shingles, pair)) for pair in pairs])
    z_scores = ((hashes[:, 0] == hashes[:, 1]).mean(axis=1) - exact) / np.sqrt(
        exact * (1 - exact) / hashes.shape[-1]
    )
    assert abs(z_scores.mean()) < 0.5 and 0.7 < z_scores.std() < 1.3


@pytest.mark.parametrize("compared", [16, 64, 160])
def test_prunes_when_posterior_falls_below_tolerance(compared):
    def compute_posterior(matches: int) -> float:
        grid = (np.arange(100_000) + 0.5) / 100_000
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = Similarity().least_matches(compared)
    assert (
        compute_posterior(min_matches)
        >= Similarity().tolerance
        > compute_posterior(min_matches - 1)
    )


def test_false_negative_rate_at_threshold_is_negligible():
    similarity = Similarity()
    prefix_lengths = range(16, similarity.bands * similarity.rows + 1, 16)
    prune_prob_bound = sum(
        math.comb(n, m) * 0.8**m * 0.2 ** (n - m)
        for n in prefix_lengths
        for m in range(similarity.least_matches(n))
    )
    assert (1 - 0.8**similarity.rows) ** similarity.bands + prune_prob_bound < 5e-6


def test_drops_unlikely_pairs_and_pairs_matched_in_earlier_band():
    signature = np.arange(160)
    positions = np.arange(160)
    in_band = (positions >= 5) & (positions < 10)
    candidates = [
        np.where(match_mask | in_band, signature, -1)
        for match_mask in (positions % 5 > 0, positions % 2 > 0, positions < 150)
    ]
    is_plausible = Similarity().plausible(
        np.array([signature, *candidates]), np.ones((1, 3), bool), band=1
    )
    assert is_plausible.tolist() == [[True, False, False]]
