"""Executor-side functions that process one block or tile of the similarity join.

A tile pairs the nodes of its left block with those of its right block, which may be the same block. Pairs are stored
as a boolean matrix whose rows correspond to the tile's first rows and whose columns correspond to its last rows.
"""

from itertools import compress, pairwise

import numpy as np
import pyarrow as pa

from shelfwatch.llm.minhash import VALUE, Similarity
from shelfwatch.llm.support.words import lengths_to_offsets, get_utf8_buffers

# Bucket IDs store the band index from this bit upwards, so ordering by bucket also orders by band.
BAND_SHIFT = 53
TILE_KEYS = ["bucket", "left_block", "right_block"]
CANDIDATES_SCHEMA = pa.schema(
    dict.fromkeys([*TILE_KEYS, "block", "node", "place"], pa.int64())
    | {"partners": pa.binary()}
)
PROFILE_SCHEMA = pa.schema(
    dict.fromkeys(["node", "clique", "family", "copies", "n_shingles"], pa.int64())
    | dict.fromkeys(["unshared", "shared", "difference"], pa.list_(pa.int64()))
)
LINKS_SCHEMA = pa.schema(dict.fromkeys(["node", "anchor", "n_links"], pa.int64()))

# A text is a variant of a consensus if they differ in at most this fraction of its shingles. Short differences are
# cheap to shuffle, so the allowance is doubled, adding at most _SHORT_DIFFERENCE shingles.
_VARIANT_SHARE = 0.25
_SHORT_DIFFERENCE = 128


def survey_block(
    similarity: Similarity, block: pa.RecordBatch
) -> pa.RecordBatch | None:
    """Profile the block's own nodes against the consensus of the sampled texts.

    Variants of the consensus get a ``family`` and their ``difference`` from it, and the closest also get a ``clique``.
    Each shingle is emitted once: in a node's ``unshared`` if no other node in the block has it, or otherwise in the
    first node's ``shared``.
    """
    is_own = np.asarray(block["is_own"])
    if not is_own.any():
        return None
    own_rows = block.filter(is_own)
    is_sampled = np.asarray(block["votes"])
    hashes, offsets = similarity.shingle_hashes(block["text"])
    shingle_sets = [
        np.unique(hashes[start:end].view(np.int64)) for start, end in pairwise(offsets)
    ]
    sample_shingles, sample_counts = np.unique(
        np.concatenate([shingle_sets[0][:0], *compress(shingle_sets, is_sampled)]),
        return_counts=True,
    )
    consensus, shingle_sets = sample_shingles[
        2 * sample_counts > np.count_nonzero(is_sampled)
    ], list(compress(shingle_sets, is_own))
    differences = [
        _diff_from_consensus(shingle_set, consensus) for shingle_set in shingle_sets
    ]
    is_variant = np.array([difference is not None for difference in differences])
    is_near = is_variant & similarity.near_consensus(block["text"], is_sampled)[is_own]
    cliques, families = (
        pa.array(own_rows["crowd"].to_numpy(), mask=~is_member)
        for is_member in (is_near, is_variant)
    )

    shingles = np.concatenate(shingle_sets)
    sizes = list(map(len, shingle_sets))
    distinct, inverse, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_unshared = doc_freqs[inverse] == 1
    unshared = np.split(
        shingles[is_unshared],
        lengths_to_offsets(is_unshared)[lengths_to_offsets(sizes)[1:-1]],
    )
    shared = [distinct[doc_freqs > 1], *[distinct[:0]] * (len(own_rows) - 1)]
    columns = [
        own_rows["node"],
        cliques,
        families,
        own_rows["copies"],
        sizes,
        unshared,
        shared,
        differences,
    ]
    return pa.record_batch(columns, PROFILE_SCHEMA)


def prune_tile(similarity: Similarity, tile: pa.RecordBatch) -> pa.RecordBatch | None:
    """Prune pairs by MinHash signature and return the nodes that still have a candidate.

    For left-side nodes, ``partners`` is a bitmap with one bit for each right-side position (``place``).
    """
    tile, n_left, n_right = _sides(tile)
    if not n_left or not n_right:
        return None
    signatures = (
        get_utf8_buffers(tile["signature"])[0].view(VALUE).reshape(len(tile), -1)
    )
    positions = np.arange(len(tile)) - (len(tile) - n_right)
    pairs = _pending_pairs(tile, n_left, n_right)
    candidates = similarity.plausible(
        signatures, pairs, tile["bucket"][0].as_py() >> BAND_SHIFT
    )
    if not candidates.any():
        return None
    bitmaps = [
        *map(bytes, np.packbits(candidates, axis=1)),
        *[b""] * (len(tile) - n_left),
    ]
    batch = pa.record_batch([*tile.columns[:5], positions, bitmaps], CANDIDATES_SCHEMA)
    return batch.filter(_weighted_degrees(candidates, np.ones(len(tile), np.int64)) > 0)


def verify_tile(similarity: Similarity, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Verify candidate pairs by exact comparison and return the linked nodes.

    Each node has its number of linked rows and the ``anchor`` of its connected component within this tile.
    """
    tile, n_left, n_right = _sides(tile)
    candidates = np.unpackbits(
        get_utf8_buffers(tile["partners"])[0].reshape(n_left, -1), axis=1
    ).view(bool)
    links = candidates[:, tile["place"].to_numpy()[-n_right:]] & similarity.linked(
        tile["text"], (n_left, n_right)
    )
    return _summary(tile, links)


def compare_variants(
    similarity: Similarity, tile: pa.RecordBatch
) -> pa.RecordBatch | None:
    """Compute the same output as ``verify_tile`` for a family's tile, using only the differences from the consensus."""
    tile, n_left, n_right = _sides(tile)
    if not n_left or not n_right:
        return None
    links = similarity.linked_variants(
        tile["difference"], tile["n_shingles"].to_numpy(), (n_left, n_right)
    )
    return _summary(tile, links & _pending_pairs(tile, n_left, n_right))


def _diff_from_consensus(
    shingles: np.ndarray, consensus: np.ndarray
) -> np.ndarray | None:
    """Return the symmetric difference from the consensus, or ``None`` if it is too large for a variant."""
    difference = np.setxor1d(shingles, consensus, assume_unique=True)
    allowance = _VARIANT_SHARE * len(shingles)
    return (
        difference
        if len(difference) <= allowance + min(allowance, _SHORT_DIFFERENCE)
        else None
    )


def _pending_pairs(tile: pa.RecordBatch, n_left: int, n_right: int) -> np.ndarray:
    """Return a mask of the tile's unique pairs, excluding those within a ``party``, which are handled elsewhere."""
    positions = np.arange(len(tile))
    group_ids = tile["party"].to_numpy()
    return (positions[:n_left, None] < positions[-n_right:]) & (
        group_ids[:n_left, None] != group_ids[-n_right:]
    )


def _summary(tile: pa.RecordBatch, links: np.ndarray) -> pa.RecordBatch:
    nodes = tile["node"].to_numpy()
    n_links = _weighted_degrees(links, tile["copies"].to_numpy())
    return pa.record_batch(
        [nodes, nodes[_component_roots(links, len(tile))], n_links], LINKS_SCHEMA
    ).filter(n_links > 0)


def _sides(tile: pa.RecordBatch) -> tuple[pa.RecordBatch, int, int]:
    """Return the tile sorted by block and node, with the row counts of its left (first) and right (last) sides."""
    block = tile["block"].to_numpy()
    n_left, n_right = (
        np.count_nonzero(block == tile[side][0].as_py())
        for side in ("left_block", "right_block")
    )
    return tile.take(np.lexsort([tile["node"].to_numpy(), block])), n_left, n_right


def _weighted_degrees(pairs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each row of a tile, sum the weights of the rows that it is paired with."""
    (n_left, n_right), degrees = pairs.shape, np.zeros_like(weights)
    degrees[:n_left] += pairs @ weights[-n_right:]
    degrees[-n_right:] += weights[:n_left] @ pairs
    return degrees


def _component_roots(pairs: np.ndarray, n_rows: int) -> np.ndarray:
    """For each row of a tile, return the minimum row index in its connected component."""
    left, right = np.nonzero(pairs)
    right = right + n_rows - pairs.shape[1]
    roots = np.arange(n_rows)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
    return roots
