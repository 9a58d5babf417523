"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

Each text gets two small collections of sketches, each sketch made of a few
minhashes. A hash table's key pairs one sketch of either collection, so that
16 + 16 sketches serve 256 tables. Texts that meet in a table form candidate
groups; within a group all pairs are compared on their full sets.

With three minhashes a sketch, two texts of similarity 0.75 miss each other in
all tables with a probability of 0.0003, and of 0.8 with 0.00002. A sketch that
no other text has can't meet anyone and is dropped before tables are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.graph import components, smallest_reachable
from clickcast.llm.words import NOT_SPACE, Texts, mix, text_slices
from clickcast.sources.storage import materialize

SHINGLE_WORDS = 5
SKETCHES = 16
MINHASHES = 3
#: A task compares at most so many texts with each other, of so many shingles together.
COMPARED_TEXTS, COMPARED_SHINGLES = 1000, 1 << 20

_MULTIPLIERS = np.random.default_rng(4).integers(1, 2**63, 2 * SKETCHES * MINHASHES, dtype=np.uint64) | np.uint64(1)
_PLACES = np.random.default_rng(5).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of shingle hashes, one after the other, and where each set starts (one more at the end).

    Shorter texts have one shingle of all their words; texts without words have none.
    """
    first, last, bounds = texts.words(NOT_SPACE)
    words = texts.hashes(first, last)
    whole = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for i, place in enumerate(_PLACES):
        whole += words[i : i + len(whole)] * place
    whole = mix(whole)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            own = np.sort(whole[a : b - SHINGLE_WORDS + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            sets.append(mix((words[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(words[:0])
    starts = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=starts[1:])
    return np.concatenate(sets), starts


def sketch(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: the id, ``n_shingles``, ``digest`` (equal for equal sets) and ``sketches`` (none without words)."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                shingles, starts = shingle_sets(texts)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                at = starts[full]
                digests = np.zeros((len(texts), 2), np.int64)
                sketches = np.zeros((len(full), 2 * SKETCHES), np.uint64)
                if len(full):
                    digests[full, 0] = np.add.reduceat(shingles, at).view(np.int64)
                    digests[full, 1] = np.add.reduceat(mix(shingles), at).view(np.int64)
                    for i, multiplier in enumerate(_MULTIPLIERS):
                        least = np.minimum.reduceat(shingles * multiplier, at)
                        sketches[:, i // MINHASHES] += mix(least + np.uint64(i))
                ends = np.zeros(len(texts) + 1, np.int32)
                np.cumsum((sizes > 0) * 2 * SKETCHES, out=ends[1:])
                raw = digests.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.row, len(texts)), pa.array(sizes, pa.int64()),
                        pa.array([raw[i : i + 16] for i in range(0, len(raw), 16)], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(sketches.view(np.int64).ravel())),
                    ],
                    ["id", "n_shingles", "digest", "sketches"],
                )

    return documents.select(F.col(id_column).cast("long").alias("id"), text_column).mapInArrow(
        sketched, "id long, n_shingles long, digest binary, sketches array<long>"
    )


def _candidate_links(different: DataFrame) -> DataFrame:
    """Links that join all texts which meet in a table: from each to the smallest id in its table."""
    own = different.select("id", F.posexplode("sketches").alias("place", "value"))
    common = own.groupBy("place", "value").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    shared = own.join(common.select("place", "value"), ["place", "value"]).groupBy("id").agg(
        F.collect_list(F.when(F.col("place") < SKETCHES, F.struct("place", "value"))).alias("a"),
        F.collect_list(F.when(F.col("place") >= SKETCHES, F.struct("place", "value"))).alias("b"),
    )
    keys = shared.select("id", F.explode("a").alias("a"), "b").select("id", "a", F.explode("b").alias("b"))
    keys = materialize(keys.select("id", F.xxhash64("a", "b").alias("key")), "table-keys")
    tables = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    return keys.join(tables.select("key", "least"), "key").where("id > least").select("id", "least").distinct()


def _linked(sets: list[np.ndarray], threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets with 100 * intersection >= threshold * union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    order = order[count[column[order]] > 1]  # a shingle of one text is in no intersection
    common = np.zeros((len(sets), len(sets)), np.float32)
    if len(order):
        _, column = np.unique(column[order], return_inverse=True)
        owner = owner[order]
        width = max(256, (1 << 22) // len(sets))
        for start in range(0, int(column[-1]) + 1, width):
            a, b = np.searchsorted(column, [start, start + width])
            has = np.zeros((len(sets), int(column[b - 1]) - start + 1), np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            common += has @ has.T
    common = common.astype(np.int64)
    return np.nonzero(np.triu(100 * common >= threshold * (sizes[:, None] + sizes - common), 1))


def _confirm(threshold: int):
    def confirm(key: tuple, table: pa.Table) -> pa.Table:
        ids, sets = table.column("id").to_numpy(), []
        for texts in text_slices(table.column("text").combine_chunks()):
            shingles, starts = shingle_sets(texts)
            sets += np.split(shingles, starts[1:-1])
        a, b = _linked(sets, threshold)
        nodes, roots = smallest_reachable(ids[a], ids[b])
        return pa.table({"a": pa.array(nodes, pa.int64()), "b": pa.array(roots, pa.int64())})

    return confirm


def near_duplicates(
    documents: DataFrame, threshold: int = 75, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``threshold`` percent.

    The similarity is the Jaccard index of the sets of five-word shingles (words
    between blanks, A-Z taken as a-z); a shorter text is one shingle. ``id_column``
    holds whole numbers, each once; rows without an id are left out.

    Returns the id column, ``n_shingles`` and ``component_id``, the smallest id
    that links lead to. Null or empty texts have no shingles and no links.
    """
    documents = documents.where(F.col(id_column).isNotNull())
    sketches = materialize(sketch(documents, id_column, text_column), "sketches")
    # equal sets need no comparison: the smallest id stands for all
    equal = sketches.where("n_shingles > 0").groupBy("n_shingles", "digest").agg(
        F.min("id").alias("first"), F.min_by("sketches", "id").alias("sketches")
    )
    equal = materialize(equal, "different-texts")
    groups = components(_candidate_links(equal.select(F.col("first").alias("id"), "sketches")))
    groups = groups.join(equal.select(F.col("first").alias("node"), "n_shingles"), "node")
    groups = materialize(groups, "candidate-groups")
    # a large group is cut into blocks, and every two blocks meet in a task
    blocks = groups.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") * 2 / COMPARED_TEXTS, F.sum("n_shingles") * 2 / COMPARED_SHINGLES)).cast("int").alias("blocks")
    ).withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    block, other = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.expr("sequence(0, blocks - 1)"))
    members = groups.join(blocks, "component").select("node", "component", block.alias("own"), other.alias("other"))
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # the members grow with the documents, so they are never broadcast
    links = texts.join(members.hint("merge"), texts.id == members.node).select(
        "id", "text", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    ).groupBy("component", "low", "high").applyInArrow(_confirm(threshold), "a long, b long")
    linked = components(links).withColumnRenamed("node", "first")
    first = equal.join(linked, "first", "left").select(
        "n_shingles", "digest", F.coalesce("component", "first").alias("component_id")
    )
    return sketches.join(first, ["n_shingles", "digest"], "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
