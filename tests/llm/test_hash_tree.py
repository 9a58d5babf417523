"""The tree's digests, proofs and folded roots equal those of a plain one built node by node."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from clickcast.llm.hash_tree import manifest, row_digest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def layers(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def path(tree: list[list[str]], i: int) -> list[tuple[list[str], list[str]]]:
    around = []
    for nodes in tree[:-1]:
        first = i - i % 3
        around.append((nodes[first:i], nodes[i + 1 : first + 3]))
        i //= 3
    return around


def check(rows, altered):
    """Compare the manifest of ``rows`` (id, group, value) with a plain one."""
    columns = [F.col("id"), F.col("group"), F.col("value")]
    now = row_digest([*columns[:2], F.when(F.col("id").isin(altered), F.lit("altered")).otherwise(F.col("value"))])
    found = {r.id: r for r in manifest(rows, "id", "group", row_digest(columns), now).collect()}
    groups = defaultdict(dict)
    for r in rows.collect():
        groups[r.group][r.id] = [
            digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.id, r.group, value)))
            for value in (r.value, "altered" if r.id in altered else r.value)
        ]
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [layers([groups[g][i][0] for i in sorted(groups[g])]) for g in names]
    top = layers([tree[-1][0] for tree in trees])
    for number, (name, tree) in enumerate(zip(names, trees, strict=True)):
        for place, i in enumerate(sorted(groups[name])):
            around = path(tree, place) + path(top, number)
            folded = groups[name][i][1]
            for left, right in around:
                folded = digest(*left, folded, *right)
            proof = digest(*(s for left, right in around for s in left + right))
            row = found.pop(i)
            assert row.leaf == groups[name][i][0] and row.subroot == tree[-1][0] and row.root == top[-1][0]
            assert (row.proof_sha256, row.folded_root, row.verified) == (proof, folded, i not in altered)
    assert not found


def test_small_groups_with_nulls(spark):
    rows = [(i, [None, "", "é", "b", "a"][i % 7 % 5], None if i % 4 == 0 else "§" * (i % 3)) for i in range(60)] + [(99, "alone", "x")]
    check(spark.createDataFrame(rows, "id long, group string, value string").repartition(4), [3, 4, 99])


def test_group_of_several_parts(spark):
    rows = spark.range(41_000).select("id", F.when(F.col("id") < 40_000, "large").otherwise("small").alias("group"), F.lit("v").alias("value"))
    check(rows, [0, 2186, 2187, 39_999, 40_500])


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, None)], "id long, group string, value string")
    check(one, [])
    assert manifest(one.limit(0), "id", "group", row_digest([F.col("id")])).collect() == []
