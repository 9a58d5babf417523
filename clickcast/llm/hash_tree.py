"""A hash tree over the rows of a table: one digest for all of them, and a proof for each.

Every node hashes up to three children in a row. While a parent is hashed, the
state before each child is kept; a row that may have changed is then folded
up the tree by going on from these states with its own digest and the siblings
to the right, without hashing those to the left again.

Rows form a tree for each group, in order of their ids, and the groups' roots a
tree on top. Trees are cut into parts of seven levels, which tasks work on one by
one, so no task holds more than a part, however many rows a group has.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.operators.ordered import running_totals
from clickcast.sources.storage import materialize

CHILDREN = 3
LEVELS = 7
PART = CHILDREN**LEVELS

#: The siblings left and right of a node and its forebears, level by level.
Path = list[tuple[str, str]]


def row_digest(columns: Sequence[Column]) -> Column:
    """The hexadecimal SHA-256 of a row: each value's length in bytes, a colon and its text, or ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def levels_above(nodes: int) -> int:
    """How many levels lie above so many nodes, until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // CHILDREN), levels + 1
    return levels


def grow(digests: Sequence[str], levels: int) -> tuple[str, list[list]]:
    """The root over ``digests``, and for each level the hash states before its nodes."""
    states = []
    for _ in range(levels):
        before, parents = [], []
        for at in range(0, len(digests), CHILDREN):
            state = sha256()
            for child in digests[at : at + CHILDREN]:
                before.append(state.copy())
                state.update(child.encode())
            parents.append(state.hexdigest())
        states.append(before)
        digests = parents
    return digests[0], states


def siblings(digests: Sequence[str], levels: int) -> list[Path]:
    """The path of each of ``digests`` to the root over them."""
    paths: list[Path] = [[] for _ in digests]
    for level in range(levels):
        width, parents = CHILDREN**level, []
        for at in range(0, len(digests), CHILDREN):
            run = digests[at : at + CHILDREN]
            for i in range(len(run)):
                around = "".join(run[:i]), "".join(run[i + 1 :])
                for path in paths[(at + i) * width : (at + i + 1) * width]:
                    path.append(around)
            parents.append(sha256("".join(run).encode()).hexdigest())
        digests = parents
    return paths


def _in_order(table: pa.Table) -> tuple[pa.Table, list[str], int]:
    table = table.sort_by("place")
    return table, table.column("digest").to_pylist(), min(LEVELS, levels_above(table.column("size")[0].as_py()))


def _root_of_part(key: tuple, table: pa.Table) -> pa.Table:
    _, digests, levels = _in_order(table)
    tree, part = (k.as_py() for k in key)
    size = -(-table.column("size")[0].as_py() // PART)
    return pa.table({"tree": [tree], "place": [part], "size": [size], "digest": [grow(digests, levels)[0]]})


def _paths_of_part(key: tuple, table: pa.Table, above: pa.Table) -> pa.Table:
    """The path of each node of a part, which goes on with the part's own."""
    table, digests, levels = _in_order(table)
    upper = [(s["left"], s["right"]) for s in above.column("path")[0].as_py()] if len(above) else []
    paths = [[{"left": a, "right": b} for a, b in path + upper] for path in siblings(digests, levels)]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table({"tree": table.column("tree"), "place": table.column("place"), "path": pa.array(paths, kind)})


def _fold_part(key: tuple, table: pa.Table, above: pa.Table) -> pa.Table:
    """Prove the rows of a part and fold their digests as they are now up to the root."""
    table, digests, levels = _in_order(table)
    upper = [(s["left"], s["right"]) for s in above.column("path")[0].as_py()] if len(above) else []
    upper_states = [(sha256(left.encode()), right.encode()) for left, right in upper]
    upper_proof = "".join(left + right for left, right in upper).encode()
    _, states = grow(digests, levels)
    proofs, folded = [], []
    for i, (path, now) in enumerate(zip(siblings(digests, levels), table.column("now").to_pylist(), strict=True)):
        proofs.append(sha256("".join(left + right for left, right in path).encode() + upper_proof).hexdigest())
        for before, (_, right) in zip(states, path, strict=True):
            state = before[i].copy()
            state.update(now.encode() + right.encode())
            now, i = state.hexdigest(), i // CHILDREN
        for before, right in upper_states:
            state = before.copy()
            state.update(now.encode() + right)
            now = state.hexdigest()
        folded.append(now)
    kept = table.select(["id", "digest", "tree"])
    return kept.append_column("proof_sha256", pa.array(proofs, pa.string())).append_column("folded_root", pa.array(folded, pa.string()))


def _parts(nodes: DataFrame):
    return nodes.withColumn("part", F.floor(F.col("place") / PART)).groupBy("tree", "part")


def _climb(nodes: DataFrame, largest: int) -> tuple[DataFrame, list[DataFrame]]:
    """The root of each tree, and the nodes at the foot of every stack of parts but the lowest."""
    layers = []
    while True:
        nodes = materialize(_parts(nodes).applyInArrow(_root_of_part, "tree long, place long, size long, digest string"), "tree-parts")
        largest = -(-largest // PART)
        if largest <= 1:
            return nodes, layers
        layers.append(nodes)


def manifest(rows: DataFrame, id_column: str, group_column: str, leaf: Column, now: Column | None = None) -> DataFrame:
    """Digest a table and check its rows against that digest.

    ``leaf`` is a row's digest when the table was sealed (see ``row_digest``) and
    ``now`` its digest as the row is found today (the same unless given).

    Returns for each row: the id column, ``leaf``, ``subroot`` (of its group),
    ``root`` (of all groups, in order of their names, null first),
    ``proof_sha256`` (the digest of all siblings on the way to the root),
    ``folded_root`` (the root that ``now`` leads to) and ``verified``, whether
    that is ``root``. Rows of a group are in order of id (null first), and rows
    with the same id in order of their digests. No rows give no rows.
    """
    leaves = rows.select(
        F.col(id_column).alias("id"), F.col(group_column).alias("group"), leaf.alias("digest"),
        (leaf if now is None else now).alias("now"), F.lit(1).alias("one"),
    )
    order = [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest"), F.col("now")]
    leaves = materialize(running_totals(leaves, order, "one", "number"), "leaves")
    groups = materialize(
        leaves.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size"), F.lit(1).alias("one")), "groups"
    )
    groups = materialize(running_totals(groups, [F.col("first")], "one", "tree").drop("one"), "trees")
    count, largest = groups.agg(F.count("*"), F.max("size")).first()
    same = leaves["group"].eqNullSafe(groups["group"])
    leaves = leaves.join(groups, same).select(
        "id", "digest", "now", "tree", (F.col("number") - F.col("first")).alias("place"), "size"
    )
    roots, layers = _climb(leaves, largest or 0)
    # the groups' roots are the leaves of one more tree
    tops = roots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(count).cast("long").alias("size"), "digest")
    top, top_layers = _climb(tops, count)
    # and now down again: every part gets the path from its own root
    paths = top.select("tree", "place", F.expr("cast(array() as array<struct<left:string,right:string>>)").alias("path"))
    schema = "tree long, place long, path array<struct<left:string,right:string>>"
    for nodes in [*reversed(top_layers), tops]:
        paths = _parts(nodes).cogroup(paths.groupBy("tree", "place")).applyInArrow(_paths_of_part, schema)
    paths = materialize(paths.select((F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "path"), "tree-paths")
    for nodes in reversed(layers):
        paths = materialize(_parts(nodes).cogroup(paths.groupBy("tree", "place")).applyInArrow(_paths_of_part, schema), "tree-paths")
    kind = rows.schema[id_column].dataType.simpleString()
    proved = _parts(leaves).cogroup(paths.groupBy("tree", "place")).applyInArrow(
        _fold_part, f"id {kind}, digest string, tree long, proof_sha256 string, folded_root string"
    )
    root = F.lit(next((r.digest for r in top.collect()), None)).cast("string")
    subroots = roots.select("tree", F.col("digest").alias("subroot"), root.alias("root"))
    return proved.join(subroots, "tree").select(
        F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
