"""Test the manifest against reference Merkle trees built level by level. Tampered texts are synthetic."""

from itertools import groupby

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, sha2

from shelfwatch.llm.manifest import FIELDS, Manifest
from shelfwatch.llm.postorder_log import TreeShape, proof_digest
from tests.llm.corpora import create_documents_df, to_sorted_tuples
from tests.llm.merkle_trees import (
    digest,
    compute_root_from_proof,
    leaf_of,
    build_tree_levels,
    build_expected_manifest,
)

PROOF_COLUMNS = ["doc_id", "source", "leaf", "subroot", "root", "proof"]


def with_extra_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {"n_chars": length("text")}
        | dict.fromkeys(["leaf", "tree", "index"], lit("mine"))
    )


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def extract_proofs(rows: list[dict]) -> list[tuple]:
    return to_sorted_tuples(
        [*map(row.get, PROOF_COLUMNS[:-1]), list(map(tuple, row["proof"]))]
        for row in rows
    )


def traverse_postorder(
    levels: list[list[str]], arity: int, level: int, index: int = 0
) -> list[tuple[int, str]]:
    children = (
        range(index * arity, min((index + 1) * arity, len(levels[level - 1])))
        if level
        else ()
    )
    descendants = [
        node
        for child in children
        for node in traverse_postorder(levels, arity, level - 1, child)
    ]
    return [*descendants, (level, levels[level][index])]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_build_tier_emits_nodes_in_postorder(spark, arity):
    trees_df = spark.range(1, 90).selectExpr(
        "id AS tree", "id AS n_leaves", "explode(sequence(id - 1, 0)) AS index"
    )
    leaves_df = trees_df.withColumn("digest", sha2(col("index").cast("string"), 256))
    logs = dict(
        TreeShape(arity, levels=7)
        .build_tier(leaves_df, 0)
        .select("n_leaves", "log")
        .collect()
    )
    for n_leaves in range(1, 90):
        levels = build_tree_levels([digest(str(i)) for i in range(n_leaves)], arity)
        assert logs[n_leaves] == [
            node for _, node in traverse_postorder(levels, arity, len(levels) - 1)
        ]


@pytest.mark.parametrize("shape", [TreeShape(3, 1), TreeShape(2, 3)], ids=str)
def test_distributed_build_matches_sequential_log_and_proofs(
    strained_spark, output, shape
):
    source_sizes = {None: 28, "": 1, "Z": 27, "a": 2, "é": 9, "￿": 10, "😀": 4} | {
        f"s{n}": 1 + n % 3 for n in range(9)
    }
    rows = [
        (7 - 3 * n, f"text {n}", "north", source)
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    docs = with_extra_columns(create_documents_df(strained_spark, rows))
    Manifest(strained_spark, output).write(docs, shape=shape)

    manifest = Manifest(strained_spark, output)
    expected = build_expected_manifest(
        collect_as_dicts(docs.select(*FIELDS)), shape.arity
    )
    assert manifest.root == expected[0]["root"]
    assert extract_proofs(collect_as_dicts(manifest.proofs())) == extract_proofs(
        expected
    )
    nodes, subroots = [], []
    for tree_id, (source, source_rows) in enumerate(
        groupby(expected, lambda row: row["source"])
    ):
        levels = build_tree_levels([row["leaf"] for row in source_rows], shape.arity)
        nodes += [
            (tree_id, position, *node)
            for position, node in enumerate(
                traverse_postorder(levels, shape.arity, len(levels) - 1)
            )
        ]
        subroots.append((source, tree_id, source_sizes[source], levels[-1][0]))
    assert to_sorted_tuples(manifest.log()) == to_sorted_tuples(nodes)
    assert to_sorted_tuples(manifest.subroots()) == to_sorted_tuples(subroots)


def test_edge_case_rows_have_proofs_and_only_unchanged_rows_verify(
    spark, odd_docs, output
):
    docs = with_extra_columns(
        odd_docs.unionByName(
            create_documents_df(spark, [(5, "Another version.", None, "b")]), True
        )
    )
    manifest = Manifest(spark, output).write(docs)
    expected = build_expected_manifest(collect_as_dicts(docs.select(*FIELDS)), 3)
    proofs = collect_as_dicts(
        manifest.proofs().withColumn("summary", proof_digest("proof"))
    )
    assert extract_proofs(proofs) == extract_proofs(expected)
    assert all(row["summary"] == digest(*map("".join, row["proof"])) for row in proofs)
    assert [row.verified for row in manifest.verify(docs).collect()] == [True] * len(
        expected
    )

    candidates_df = with_extra_columns(
        create_documents_df(
            spark,
            [(1, "", "north", "a"), (2, "", "north", "a"), (404, "New.", None, "a")],
        )
    )
    tampered, unchanged, unknown = sorted(manifest.verify(candidates_df).collect())
    assert (tampered.verified, unchanged.verified, unknown.verified) == (
        False,
        True,
        False,
    )
    assert (
        tampered.folded_root
        == compute_root_from_proof(
            leaf_of(collect_as_dicts(candidates_df)[0]), tampered.proof
        )
        != manifest.root
    )
    assert compute_root_from_proof(tampered.leaf, tampered.proof) == manifest.root
    assert (unknown.leaf, unknown.subroot, unknown.proof, unknown.folded_root) == (
        None,
    ) * 4


def test_root_is_leaf_for_single_row_and_none_for_empty_input(spark, no_docs, tmp_path):
    single_row_df = with_extra_columns(create_documents_df(spark, [(1, "Alone.")]))
    manifest = Manifest(spark, f"{tmp_path}/lone").write(single_row_df)
    (row,) = manifest.proofs(col("doc_id") == 1).collect()
    assert (row.leaf, row.subroot, row.root, row.proof) == (
        *[leaf_of(collect_as_dicts(single_row_df)[0])] * 3,
        [],
    )
    empty_manifest = Manifest(spark, f"{tmp_path}/empty").write(
        with_extra_columns(no_docs)
    )
    assert empty_manifest.root is None and empty_manifest.proofs().collect() == []
    assert [row.verified for row in empty_manifest.verify(single_row_df).collect()] == [
        False
    ]
