"""Language identification that weighs all the evidence about a text by Bayes' rule.

The text's own letters count, and so do the language its markup declares, a
language code in its address, and what its host usually publishes. How far each
of these can be trusted is learned by counting how often it agrees with the text.
A host's habits are smoothed towards its domain's, and these towards all hosts'.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.sums import partition_sums
from clickcast.llm.words import LOWER, Texts, text_slices
from clickcast.sources.storage import materialize

#: Counters for runs of three bytes, for each language.
RUNS = 1 << 16
#: A long text counts as so many independent runs at most, so that no evidence is beyond doubt.
TRUSTED_RUNS = 100
#: Observations of a host (or domain) that outweigh those of the level above.
HOST_SMOOTHING = 20.0
#: Languages whose letters are counted in one pass over their texts.
COUNTED_AT_ONCE = 64

_LETTER = LOWER.copy()
_LETTER[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _code(column: Column) -> Column:
    """``en`` for ``en``, ``EN-us`` or ``en_GB``; null for what is no language code."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(column)), "^([a-z]{2,3})([-_].*)?$", 1), F.lit(""))


def address_code(url: Column) -> Column:
    """The language code that is a whole part of a URL's path or its host's first or last part, such as ``/fr/``; else null."""
    in_path = F.regexp_extract(url, "://[^/?#]*/(?:[^?#]*/)?([a-z]{2})(?:[/?#]|$)", 1)
    in_host = F.regexp_extract(url, "://(?:([a-z]{2})[.][^/?#]*|[^/?#]*[.]([a-z]{2})(?:[:/?#]|$))", 1)
    return F.coalesce(F.nullif(in_path, F.lit("")), F.nullif(in_host, F.lit("")))


def _runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each byte with the two before it, and whether a letter is among them."""
    letters = _LETTER[texts.data].astype(np.uint32)
    runs = np.zeros(len(letters), np.uint32)
    runs[2:] = letters[2:] + letters[1:-1] * np.uint32(0x9E3B) + letters[:-2] * np.uint32(0x85EBCA6B)
    runs ^= runs >> np.uint32(15)
    runs *= np.uint32(0x2C1B3C6D)
    known = letters != 32
    known[2:] |= known[1:-1] | known[:-2]
    return (runs >> np.uint32(16)).astype(np.int64), known


def identify(
    rows: DataFrame, id_column: str, text_column: str, declared: Column | None = None, address: Column | None = None,
    host: Column | None = None, least_probability: float = 0.5,
) -> DataFrame:
    """The language of every row.

    ``declared`` is the language that a text's markup or metadata names, ``address``
    a code found in its URL, and ``host`` who publishes it; nulls are no evidence.
    The languages are those declared, and their letters are learned from the texts
    declared so, which may be wrong now and then. Without any declaration, no
    language is known. Each language takes a quarter of a megabyte in every worker.

    Returns the id column, ``text_language`` (by its letters alone), ``language`` and
    its ``probability``. A text without letters, or whose best language is less
    likely than ``least_probability``, has the language null.
    """
    none = F.lit(None).cast("string")
    declared, address, host = (none if c is None else c for c in (declared, address, host))
    rows = rows.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), _code(declared).alias("declared"),
        F.lower(address).alias("address"), F.lower(host).alias("host"),
    )
    # codes have two or three letters, so there can't be many
    languages = sorted(row.declared for row in rows.where("declared is not null").select("declared").distinct().collect())
    width = max(len(languages), 1)

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((len(block), RUNS))
        own = np.array([block.index(d) for d in batch.column(1).to_pylist()])
        for texts in text_slices(batch.column(0)):
            runs, known = _runs(texts)
            language = np.repeat(own[texts.row : texts.row + len(texts)], np.diff(texts.starts))
            body, known = runs[texts.starts[0] : texts.starts[-1]], known[texts.starts[0] : texts.starts[-1]]
            for i in np.unique(language):
                total[i] += np.bincount(body[known & (language == i)], minlength=RUNS)
        return total

    counts = np.zeros((width, RUNS), np.float32)
    for first in range(0, len(languages), COUNTED_AT_ONCE):
        block = languages[first : first + COUNTED_AT_ONCE]
        texts = rows.where(F.col("declared").isin(block)).select("text", "declared")
        counts[first : first + len(block)] = partition_sums(texts, count, (len(block), RUNS))
    general = counts.sum(0, dtype=float) + 0.5
    general /= general.sum()
    for own in counts:  # become logarithms of chances
        own[:] = np.log((own + 1000 * general) / (own.sum(dtype=float) + 1000))
    shared = rows.sparkSession.sparkContext.broadcast(counts)

    def by_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = shared.value
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                runs, known = _runs(texts)
                n = np.add.reduceat(known, texts.starts[:-1], dtype=np.int64)
                sums = np.column_stack([np.add.reduceat(np.where(known, log[runs], 0), texts.starts[:-1], dtype=np.float64) for log in logs])
                sums *= (np.minimum(n, TRUSTED_RUNS) / np.maximum(n, 1))[:, None]
                sums -= sums.max(1, keepdims=True)
                ends = np.arange(len(n) + 1, dtype=np.int32) * width
                part = [c.slice(texts.row, len(texts)) for c in (batch.column(0), *batch.columns[2:])]
                best = pa.array(np.where(n > 0, sums.argmax(1), -1), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*part, best, pa.ListArray.from_arrays(pa.array(ends), pa.array(sums.ravel()))],
                    ["id", "declared", "address", "host", "best", "logs"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    read = materialize(
        rows.mapInArrow(by_letters, f"id {kind}, declared string, address string, host string, best int, logs array<double>"), "letters"
    )
    names = F.array(*map(F.lit, languages)) if languages else F.lit(None).cast("array<string>")

    def known_code(clue: str) -> Column:
        return F.when(F.col(clue).isin(languages), F.col(clue)).when(F.col(clue).isNotNull(), "other")

    read = read.withColumns({"declared": known_code("declared"), "address": known_code("address"), "domain": F.regexp_extract("host", "([^.]+[.])?[^.]+$", 0)})
    sure = read.where("best >= 0")

    def trust(clue: str) -> DataFrame:
        """How often each code of a clue comes with texts of each language, as logarithms."""
        seen: dict[str, np.ndarray] = {}
        for code, best, n in sure.where(F.col(clue).isNotNull()).groupBy(clue, "best").count().collect():
            seen.setdefault(code, np.zeros(width))[best] = n
        total = sum(seen.values(), np.zeros(width)) + 1
        logs = [(code, np.log((n + 0.5) / total).tolist()) for code, n in seen.items()]
        return F.broadcast(rows.sparkSession.createDataFrame(logs, f"{clue} string, {clue}_logs array<double>"))

    overall = np.ones(width)
    for best, n in sure.groupBy("best").count().collect():
        overall[best] += n
    overall = F.lit((overall / overall.sum()).tolist())

    def by_language(counts: DataFrame, *keys: str) -> DataFrame:
        """Counts ``n`` of each key and language as one array ``counts`` for each key."""
        known = F.map_from_entries(F.collect_list(F.struct("best", "n")))
        every = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.try_element_at("known", i), F.lit(0.0)))
        return counts.groupBy(*keys).agg(known.alias("known")).select(*keys, every.alias("counts"))

    def smoothed(counts: str, above: Column) -> Column:
        size = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, above, lambda n, p: (n + HOST_SMOOTHING * p) / (size + HOST_SMOOTHING))

    hosts = sure.where("host is not null").groupBy("host", "domain", "best").agg(F.count("*").cast("double").alias("n"))
    domains = by_language(hosts.groupBy("domain", "best").agg(F.sum("n").alias("n")), "domain")
    domains = domains.select("domain", smoothed("counts", overall).alias("usual"))
    hosts = by_language(hosts, "host", "domain").join(domains, "domain").select("host", smoothed("counts", F.col("usual")).alias("habit"))

    total = F.col("logs")
    for clue in ("declared", "address"):
        read = read.join(trust(clue), clue, "left")
        total = F.when(F.col(f"{clue}_logs").isNull(), total).otherwise(F.zip_with(total, f"{clue}_logs", lambda a, b: a + b))
    total = F.zip_with(total, F.coalesce("habit", overall), lambda a, p: a + F.log(p))
    judged = read.join(hosts, "host", "left").withColumn("total", total).withColumn("most", F.array_max("total"))
    probability = 1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("most")))
    judged = judged.withColumn("probability", F.when(F.col("best") >= 0, probability).otherwise(0.0))
    sure_enough = (F.col("best") >= 0) & (F.col("probability") >= least_probability)
    return judged.select(
        F.col("id").alias(id_column), F.when(F.col("best") >= 0, F.get(names, F.col("best"))).alias("text_language"),
        F.when(sure_enough, F.get(names, (F.array_position("total", F.col("most")) - 1).cast("int"))).alias("language"), "probability",
    )
