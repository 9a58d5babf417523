"""Accept or reject URLs by how their characters run, learned from URLs already judged.

Two character models of variable order, one of accepted and one of rejected URLs,
give each URL two likelihoods. Their log-difference per character, compared with
a threshold set on judged URLs that neither model has seen, decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clickcast.llm.sums import partition_sums
from clickcast.llm.words import LOWER, mix

ORDER = 5
#: Counters for each model; sequences beyond that many share some.
COUNTERS = 1 << 19
#: How many observations of a sequence outweigh the model one character shorter.
SMOOTHING = 4.0
#: Steps of the threshold, in natural logarithms per character.
STEPS = np.linspace(-4, 4, 801)

Rule = tuple[str, str]  # host and path such as "example.com/en/", and the verdict


def split_url(url) -> tuple:
    """Host (A-Z in lower case) and path of a URL column, both empty without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1), upper, lower)
    return host, F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def longest_rule(host, path, rules: Sequence[Rule]) -> tuple:
    """The longest rule that fits a host (or a domain above it) and the start of a path, and its verdict; else nulls."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for pattern, says in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = pattern.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _sequences(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Each URL's first place among all characters (one more at the end), and the counters of each
    character with 0 to ORDER characters before it, and of these alone. URLs begin after ``://``."""
    urls = [(url or "").partition("://")[2].encode() or (url or "").encode() for url in column.to_pylist()]
    gap = b"\n" * ORDER
    data = LOWER[np.frombuffer(gap + gap.join(u + b"\n" for u in urls), np.uint8)].astype(np.uint64)
    sizes = np.array([len(u) + 1 for u in urls], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(starts[-1]) + np.repeat(np.arange(1, len(urls) + 1) * ORDER, sizes)
    with_next, alone, before = [], [], np.zeros(len(at), np.uint64)
    for k in range(ORDER + 1):
        if k:
            before = before * np.uint64(257) + data[at - k] + np.uint64(1)
        key = mix(before + np.uint64(k << 56))
        alone.append((key % np.uint64(COUNTERS)).astype(np.int64))
        with_next.append((mix(key + data[at]) % np.uint64(COUNTERS)).astype(np.int64))
    return starts, with_next, alone


def _log_difference(column: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Mean of log p(accepted) - log p(rejected) over each URL's characters."""
    starts, with_next, alone = _sequences(column)
    logs = []
    for together, before in counts:
        p = np.full(starts[-1], 1 / 256)
        for a, b in zip(with_next, alone, strict=True):
            # a shared counter can make the part larger than the whole
            p = (np.minimum(together[a], before[b]) + SMOOTHING * p) / (before[b] + SMOOTHING)
        logs.append(np.log(p))
    return np.add.reduceat(logs[0] - logs[1], starts[:-1]) / np.diff(starts) if len(column) else np.zeros(0)


def url_scores(urls: DataFrame, judged_column: str = "judged", url_column: str = "url") -> tuple[DataFrame, float]:
    """Adds ``url_score`` to the rows, and gives the threshold from which on a URL is acceptable.

    ``judged_column`` holds true for accepted and false for rejected URLs, and null
    for others; a fifth of the judged URLs, chosen by hash, sets the threshold, where
    the shares of wrongly accepted and wrongly rejected URLs have the least sum.
    Null URLs count as empty. Without URLs of both kinds the threshold is 0, and
    with none at all every score is 0.
    """
    url, judged = F.col(url_column), F.col(judged_column)
    known = urls.where(judged.isNotNull()).select(url.alias("url"), judged.cast("double").alias("judged"))
    held = F.pmod(F.xxhash64("url"), F.lit(5)) == 0

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((2, 2, COUNTERS))
        kinds = batch.column(1).to_numpy()
        for model, kind in enumerate((1.0, 0.0)):
            starts, with_next, alone = _sequences(batch.column(0).filter(pa.array(kinds == kind)))
            if starts[-1]:
                for a, b in zip(with_next, alone, strict=True):
                    total[model, 0] += np.bincount(a, minlength=COUNTERS)
                    total[model, 1] += np.bincount(b, minlength=COUNTERS)
        return total

    counts = partition_sums(known.where(~held), count, (2, 2, COUNTERS)).astype(np.float32)
    shared = urls.sparkSession.sparkContext.broadcast(counts)

    def tally(batch: pa.RecordBatch) -> np.ndarray:
        at = np.searchsorted(STEPS, _log_difference(batch.column(0), shared.value))
        kinds = batch.column(1).to_numpy()
        return np.array([np.bincount(at[kinds == k], minlength=len(STEPS) + 1) for k in (1.0, 0.0)], float)

    good, bad = partition_sums(known.where(held), tally, (2, len(STEPS) + 1))
    threshold = 0.0
    if good.sum() and bad.sum():
        # scores up to a step are rejected, those above it accepted
        wrong = np.cumsum(good)[:-1] / good.sum() + 1 - np.cumsum(bad)[:-1] / bad.sum()
        best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
        threshold = float(STEPS[best[len(best) // 2]])
    rows = urls.drop("url_score")
    place = rows.columns.index(url_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(_log_difference(batch.column(place), shared.value).astype(float))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, "url_score"])

    return rows.mapInArrow(score, StructType([*rows.schema, StructField("url_score", DoubleType())])), threshold


def filter_urls(pages: DataFrame, rules: Sequence[Rule], url_column: str = "url") -> DataFrame:
    """Judge every URL: by the longest rule that fits, and by its characters where none does.

    The models learn from the URLs that rules judge. Adds ``host``, ``path``,
    ``rule`` (null if none fits), ``verdict`` (``allow`` or ``block``) and
    ``url_score``, replacing columns of these names.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "url_score", "judged")
    host, path = split_url(F.col(url_column))
    rows = pages.withColumns({"host": host, "path": path})
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "judged": verdict == "allow"})
    scored, threshold = url_scores(rows, "judged", url_column)
    accepted = F.coalesce(F.col("judged"), F.col("url_score") > threshold)
    return scored.withColumn("verdict", F.when(accepted, "allow").otherwise("block")).drop("judged")
