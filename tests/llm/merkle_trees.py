"""A pure-Python reference implementation of Merkle trees, built level by level, for verifying the manifest."""

import hashlib
from itertools import batched, groupby


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def build_tree_levels(leaves: list[str], arity: int) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*children) for children in batched(levels[-1], arity)])
    return levels


def build_proof(
    levels: list[list[str]], index: int, arity: int
) -> list[tuple[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        group_start = index - index % arity
        steps.append(
            (
                "".join(nodes[group_start:index]),
                "".join(nodes[index + 1 : group_start + arity]),
            )
        )
        index //= arity
    return steps


def compute_root_from_proof(node: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def build_expected_manifest(rows: list[dict], arity: int) -> list[dict]:
    """Return the rows in manifest order, each with its ``leaf``, ``subroot``, ``root`` and ``proof``."""

    def sort_key(row: dict) -> tuple:
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_of(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["source"])
    ]
    subtrees = [
        build_tree_levels(list(map(leaf_of, group)), arity) for group in source_groups
    ]
    top_tree = build_tree_levels([tree[-1][0] for tree in subtrees], arity)
    return [
        row
        | {"leaf": tree[0][index], "subroot": tree[-1][0], "root": top_tree[-1][0]}
        | {
            "proof": build_proof(tree, index, arity)
            + build_proof(top_tree, source_index, arity)
        }
        for source_index, (group, tree) in enumerate(
            zip(source_groups, subtrees, strict=True)
        )
        for index, row in enumerate(group)
    ]
