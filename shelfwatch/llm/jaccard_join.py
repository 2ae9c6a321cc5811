"""Jaccard similarity self-join on word shingles, and near-duplicate removal.

1. Identical texts are deduplicated into one node, so any number of exact duplicates costs the same as one text.
2. Nodes whose MinHash signatures match in a band share an LSH bucket. Buckets with the same members are deduplicated.
3. Each bucket is split into blocks of bounded size, and each pair of blocks forms a tile processed by one task.
4. Within a tile, candidate pairs are pruned using only their signatures (see ``minhash``).
5. Only the texts of the remaining candidates are shuffled and compared exactly.
6. Each tile emits one row per node, with its link count and an edge that keeps its cluster connected.

Pairs are therefore never materialized as rows. However, a group of texts that overflows a block (an overflow group,
identified by ``crowd``) would still need a quadratic number of tiles in every band. To handle this skew, one linear
pass over the overflow groups first separates out three kinds of texts:

* Cliques: texts close to the group's consensus are guaranteed to be linked to each other. Their link counts are
  computed arithmetically, and they are only compared with texts outside the clique.
* Families: variants that differ from the consensus in few shingles, such as pages from one template. They are
  compared with each other once rather than per band, with an exact comparison that uses only those differences.
* Isolated texts: texts with too many shingles unique across all overflow groups cannot link to any text in those
  groups. They only share a passage with their group, such as a licence, and are removed from its buckets.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftleft,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from shelfwatch.llm.jaccard_tiles import (
    BAND_SHIFT,
    CANDIDATES_SCHEMA,
    LINKS_SCHEMA,
    PROFILE_SCHEMA,
    TILE_KEYS,
    compare_variants,
    prune_tile,
    survey_block,
    verify_tile,
)
from shelfwatch.llm.minhash import VALUE, Similarity
from shelfwatch.llm.support.tasks import map_groups, make_text_udf, sanitize_text
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.joins import lookup_join
from shelfwatch.sources.workspace import materialize

# Approximate number of texts sampled from an overflow group to compute its consensus.
_CONSENSUS_SAMPLE_SIZE = 15
# Block capacity multiplier for variants, whose differences are much smaller than full texts.
_VARIANTS_PER_TEXT = 4


@dataclass(frozen=True)
class BlockLimits:
    """Upper bounds on the average texts and bytes per block. They control partitioning and do not affect results."""

    texts: int = 256
    bytes: int = 2 << 20

    def needed(self, n_texts: Column, n_bytes: Column) -> Column:
        """Return the number of blocks required for the given text and byte counts."""
        return least(
            ceil(greatest(n_texts / self.texts, n_bytes / self.bytes)), n_texts
        )


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    blocks: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Cluster similar texts, returning ``doc_id``, ``class_id``, ``n_links`` and ``text_id`` for each input row.

    ``n_links`` counts the other rows whose ``text`` is linked to this row's, including exact duplicates. ``class_id``
    is the minimum ``doc_id`` in the connected component, and ``text_id`` is the minimum among identical texts.

    A text with fewer words than the shingle size forms a single shingle. A text that is null or has no words has no
    links and forms its own cluster. Repeated rows count as duplicates of each other. A row with a null ``doc_id`` is
    linked normally but never supplies a ``class_id``. Other columns are ignored, and empty input gives empty output.
    """
    signatures = _compute_signatures(docs, similarity)
    clusters = _classes(docs, signatures, similarity, blocks)
    return lookup_join(signatures, clusters, "digest", clusters.count(), "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("text_id", "doc_id").alias("text_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    blocks: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Keep exactly one unmodified row per ``jaccard_join`` cluster, choosing the minimum ``doc_id`` (nulls last)."""
    clusters = _classes(
        docs, _compute_signatures(docs, similarity), similarity, blocks
    ).select("digest", "leads_class")
    rows = docs.select(struct("*").alias("row"), _text_digest().alias("digest"))
    clustered = lookup_join(rows, clusters, "digest", clusters.count(), "left")
    first_row = min_by(
        "row",
        struct(isnull("row.doc_id"), "row.doc_id", xxhash64(col("row").cast("string"))),
    )
    representatives = (
        clustered.where(col("leads_class"))
        .groupBy("digest")
        .agg(first_row.alias("row"))
    )
    return (
        clustered.where(isnull("leads_class"))
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _text_digest() -> Column:
    return unhex(substring(sha2(sanitize_text("text"), 256), 1, 32))


def _compute_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``doc_id`` with the ``digest``, ``size`` and MinHash ``signature`` of its text."""
    signature = make_text_udf(docs.sparkSession, similarity.signatures, pa.binary())(
        "text"
    )
    columns = {
        "digest": _text_digest(),
        "size": octet_length("text"),
        "signature": signature,
    }
    return materialize(
        docs.select("doc_id", *[column.alias(name) for name, column in columns.items()])
    )


def _classes(
    docs: DataFrame, signatures: DataFrame, similarity: Similarity, blocks: BlockLimits
) -> DataFrame:
    """Assign a cluster to each distinct text that has a link or an exact duplicate.

    The result has the columns ``digest``, ``text_id``, ``class_id``, ``n_links`` and ``leads_class``.
    """
    nodes = materialize(
        signatures.where(col("signature").isNotNull())
        .groupBy("digest", "size", "signature")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("text_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    in_buckets = _find_shared_buckets(nodes, similarity, blocks)
    profiles = _profile_overflow_groups(in_buckets, nodes, docs, similarity, blocks)
    roles = _classify_nodes(profiles, similarity)
    bucket_members = in_buckets.join(roles, "node", "left").where(
        isnull("crowd") | ~col("is_loner")
    )
    tiles = _tiles(
        bucket_members.withColumnRenamed("family", "party"),
        blocks,
        nodes.select("node", "signature"),
    )
    candidates = materialize(
        map_groups(tiles, TILE_KEYS, partial(prune_tile, similarity), CANDIDATES_SCHEMA)
    )
    with_texts = candidates.join(
        _fetch_texts(materialize(candidates.select("node").distinct()), nodes, docs),
        "node",
    )
    verified = map_groups(
        with_texts, TILE_KEYS, partial(verify_tile, similarity), LINKS_SCHEMA
    )
    links = materialize(
        verified.union(_family_links(profiles, roles, similarity, blocks)).union(
            _clique_links(profiles)
        )
    )

    components = connected_components(links, "node", "anchor")
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
    )
    members = materialize(
        lookup_join(nodes, linked_nodes, "node", links.count(), "left")
        .where((col("copies") > 1) | col("component").isNotNull())
        .select(
            "digest",
            "text_id",
            coalesce("component", "node").alias("component"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    first_digest = min_by("digest", struct(isnull("text_id"), "text_id", "digest"))
    representatives = materialize(
        members.groupBy("component").agg(
            F.min("text_id").alias("class_id"), first_digest.alias("leader")
        )
    )
    return materialize(
        lookup_join(
            members, representatives, "component", representatives.count()
        ).select(
            "digest",
            "text_id",
            "class_id",
            "n_links",
            (col("digest") == col("leader")).alias("leads_class"),
        )
    )


def _find_shared_buckets(
    nodes: DataFrame, similarity: Similarity, blocks: BlockLimits
) -> DataFrame:
    """Return each ``node`` and its ``size`` for every LSH ``bucket`` that it shares with another node.

    If the bucket overflows a block, ``crowd`` is set to the bucket's minimum node ID.
    """
    if similarity.bands >> (63 - BAND_SHIFT):
        raise ValueError(
            f"{similarity} needs too many bands; use fewer rows for so low a threshold"
        )
    band_bytes = similarity.rows * VALUE.itemsize
    band_values = substring("signature", col("band") * band_bytes + 1, band_bytes)
    bucket = shiftleft(col("band").cast("long"), BAND_SHIFT) + pmod(
        xxhash64(band_values), 1 << BAND_SHIFT
    )
    banded = nodes.withColumn(
        "band", explode(lit(list(range(similarity.bands))))
    ).withColumn("bucket", bucket)

    # Near duplicates collide in many bands. Of buckets with identical members, only the first can yield new pairs.
    aggregates = [
        *_size_aggregates(),
        F.min("node").alias("least"),
        bit_xor(xxhash64("node")).alias("members"),
    ]
    shared_buckets = materialize(
        banded.groupBy("bucket")
        .agg(*aggregates)
        .where(col("n_texts") > 1)
        .groupBy("n_texts", "n_bytes", "least", "members")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            when(blocks.needed(col("n_texts"), col("n_bytes")) > 1, col("least")).alias(
                "crowd"
            ),
        )
    )
    return materialize(
        lookup_join(
            banded.select("bucket", "node", "size"),
            shared_buckets,
            "bucket",
            shared_buckets.count(),
        )
    )


def _size_aggregates() -> list[Column]:
    return [F.count("*").alias("n_texts"), F.sum("size").alias("n_bytes")]


def _assign_overflow_groups(in_buckets: DataFrame) -> DataFrame:
    """Assign each node in an overflowing bucket to one group, returning ``node``, ``size`` and ``crowd``.

    Each node is first labelled with the minimum group ID among its buckets. The few nodes that share no bucket with
    their group's minimum node would form a separate group, so each ID is then remapped to the most common label
    among the members of its buckets.
    """
    by_node = in_buckets.dropna(subset="crowd").groupBy("node", "size")
    labelled = materialize(
        by_node.agg(collect_set("crowd").alias("names"), F.min("crowd").alias("name"))
    )
    by_label = labelled.select(
        explode("names").alias("name"), col("name").alias("least")
    ).groupBy("name")
    label_mapping = materialize(
        by_label.agg(mode("least", deterministic=True).alias("crowd"))
    )
    return lookup_join(labelled, label_mapping, "name", label_mapping.count()).select(
        "node", "size", "crowd"
    )


def _profile_overflow_groups(
    in_buckets: DataFrame,
    nodes: DataFrame,
    docs: DataFrame,
    similarity: Similarity,
    blocks: BlockLimits,
) -> DataFrame:
    """Return one ``PROFILE_SCHEMA`` row for each node in an overflow group."""
    groups = _assign_overflow_groups(in_buckets)
    group_sizes = materialize(groups.groupBy("crowd").agg(*_size_aggregates()))
    n_groups = group_sizes.count()
    n_blocks = blocks.needed(col("n_texts"), col("n_bytes"))
    # Replicate the sample to every block of a group so that all blocks compute the same consensus.
    own_block = pmod(xxhash64("node"), n_blocks)
    is_sampled = pmod(F.hash("node"), "n_texts") < _CONSENSUS_SAMPLE_SIZE
    partitioned = (
        lookup_join(groups, group_sizes, "crowd", n_groups)
        .withColumn(
            "block",
            explode(
                when(is_sampled, _index_range(n_blocks)).otherwise(array(own_block))
            ),
        )
        .select(
            "crowd",
            "block",
            "node",
            is_sampled.alias("votes"),
            (col("block") == own_block).alias("is_own"),
        )
        .join(_fetch_texts(groups, nodes, docs), "node")
    )
    return materialize(
        map_groups(
            partitioned,
            ["crowd", "block"],
            partial(survey_block, similarity),
            PROFILE_SCHEMA,
        )
    )


def _classify_nodes(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each profiled ``node`` with its ``family``, if any, and an ``is_loner`` flag for isolated nodes.

    A text's Jaccard similarity to any other is at most the fraction of its shingles that also occur in other texts.
    """
    unshared = profiles.select(explode("unshared").alias("shingle"), "node")
    shared = profiles.select(explode("shared").alias("shingle"))
    unique_shingles = (
        unshared.unionByName(shared, allowMissingColumns=True)
        .groupBy("shingle")
        .agg(when(F.count("*") == 1, F.max("node")).alias("node"))
        .dropna()
    )
    n_shingles = F.max("n_shingles")
    is_isolated = (n_shingles - F.count("shingle")) / n_shingles < similarity.threshold
    combined = profiles.select("node", "family", "n_shingles").unionByName(
        unique_shingles, allowMissingColumns=True
    )
    return materialize(
        combined.groupBy("node").agg(
            F.max("family").alias("family"), is_isolated.alias("is_loner")
        )
    )


def _family_links(
    profiles: DataFrame, roles: DataFrame, similarity: Similarity, blocks: BlockLimits
) -> DataFrame:
    """Return ``LINKS_SCHEMA`` rows for the links within each family, excluding those within its clique."""
    variants = profiles.dropna(subset="family").join(
        roles.where("NOT is_loner"), "node", "left_semi"
    )
    members = variants.selectExpr(
        "family AS bucket",
        "node",
        "clique AS party",
        "8 * (size(difference) + 1) AS size",
    )
    variant_limits = BlockLimits(_VARIANTS_PER_TEXT * blocks.texts, blocks.bytes)
    tiles = _tiles(
        materialize(members),
        variant_limits,
        profiles.select("node", "copies", "n_shingles", "difference"),
    )
    return map_groups(
        tiles, TILE_KEYS, partial(compare_variants, similarity), LINKS_SCHEMA
    )


def _clique_links(profiles: DataFrame) -> DataFrame:
    """Return each clique ``node`` with the clique's ``anchor`` and ``n_links``, the row count of its other nodes."""
    members = profiles.select("node", "clique", "copies").dropna()
    clique_stats = materialize(
        members.groupBy("clique").agg(
            F.min("node").alias("anchor"), F.sum("copies").alias("rows")
        )
    )
    n_links = (col("rows") - col("copies")).alias("n_links")
    return lookup_join(members, clique_stats, "clique", clique_stats.count()).select(
        "node", "anchor", n_links
    )


def _tiles(in_buckets: DataFrame, blocks: BlockLimits, payload: DataFrame) -> DataFrame:
    """Replicate each node's ``payload`` row to every tile that contains the node.

    Nodes with the same ``party`` do not need to be compared. A bucket's largest ``party`` is assigned to its last
    blocks, and no tile pairs two of those blocks.
    """
    n_texts = col("n_texts")
    n_bytes = col("n_bytes")
    main = col("main")
    largest = F.max(when(col("party").isNotNull(), struct(n_texts, n_bytes, "party")))
    main_texts, main_bytes = (
        coalesce(main[name], lit(0)) for name in ("n_texts", "n_bytes")
    )
    block_counts = blocks.needed(
        n_texts - main_texts, n_bytes - main_bytes
    ), blocks.needed(main_texts, main_bytes)
    layouts = materialize(
        in_buckets.groupBy("bucket", "party")
        .agg(*_size_aggregates())
        .groupBy("bucket")
        .agg(
            largest.alias("main"),
            F.sum(n_texts).alias("n_texts"),
            F.sum(n_bytes).alias("n_bytes"),
        )
        .select("bucket", main["party"], *block_counts)
        .toDF("bucket", "main_party", "n_loose", "n_main")
        .where(col("n_loose") > 0)
    )
    is_main = col("party") == col("main_party")
    n_other_blocks = col("n_loose")
    node_hash = xxhash64("node")
    block = when(is_main, n_other_blocks + pmod(node_hash, "n_main")).otherwise(
        pmod(node_hash, n_other_blocks)
    )
    return (
        lookup_join(in_buckets, layouts, "bucket", layouts.count())
        .join(payload, "node")
        .withColumn(
            "other",
            explode(
                _index_range(
                    when(is_main, n_other_blocks).otherwise(
                        n_other_blocks + col("n_main")
                    )
                )
            ),
        )
        .select(
            "bucket",
            least(block, "other").alias("left_block"),
            greatest(block, "other").alias("right_block"),
            block.alias("block"),
            *payload.columns,
            coalesce("party", -1 - col("node")).alias("party"),
        )
    )


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _fetch_texts(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up ``text`` and ``copies`` for the distinct nodes in ``wanted``. If it is empty, ``docs`` is not scanned."""
    count = wanted.count()
    digests = lookup_join(
        nodes.select("digest", "node", "copies"), wanted.select("node"), "node", count
    )
    texts = docs.where(lit(count > 0)).select(
        _text_digest().alias("digest"), sanitize_text("text").alias("text")
    )
    return (
        lookup_join(texts, digests, "digest", count)
        .groupBy("node", "copies")
        .agg(first("text").alias("text"))
    )
