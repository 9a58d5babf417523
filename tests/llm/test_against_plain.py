"""Whole results over whole tables, compared with plain Python that looks at every row, word or pair."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickcast.llm import language
from clickcast.llm import tables as jobs
from clickcast.sources.tables import read_table
from tests.conftest import tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


@pytest.fixture(scope="module")
def texts(spark):
    """The texts by document id; null texts are none."""
    return {r.doc_id: r.text for r in read_table(spark, tables("odd"), "documents").collect()}


def _windows(words, size):
    """Runs of ``size`` words, or all of them if they are fewer."""
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()


def test_url_rules(spark):
    found = {r.page_id: r for r in jobs.url_verdicts(spark, tables("odd")).collect()}
    pages = read_table(spark, tables("odd"), "pages").collect()
    assert len(found) == len(pages)
    for page in pages:
        _, there, rest = (page.url or "").partition("://")
        host = re.split("[/?#]", rest)[0].translate(LOWER) if there else ""
        path = re.split("[?#]", rest[len(host) :])[0] if there else ""
        fits = [r for r in jobs.URL_RULES if f".{host}".endswith("." + r[0].partition("/")[0]) and path.startswith("/" + r[0].partition("/")[2])]
        rule, verdict = max(fits, key=lambda r: len(r[0]), default=(None, None))
        row = found[page.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")


def test_benchmark_words_in_documents(spark, texts):
    items = {}
    for item in read_table(spark, tables("odd"), "benchmark").collect():
        for window in _windows(ALPHANUMERIC.findall((item.text or "").translate(LOWER)), 10):
            items.setdefault(window, set()).add(item.item_id)
    sizes = {len(window) for window in items}
    found = {r.doc_id: r for r in jobs.benchmark_overlap(spark, tables("odd")).collect()}
    assert found.keys() == texts.keys() and any(r.contaminated for r in found.values())
    for doc_id, text in texts.items():
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        hit, there = set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if ids := items.get(tuple(words[at : at + size])):
                    there |= ids
                    hit.update(range(at, at + size))
        row = found[doc_id]
        there.discard(None)
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(there), bool(hit))


def test_groups_of_near_duplicates(spark, texts):
    sets = {i: _windows(WORD.findall((t or "").translate(LOWER)), 5) for i, t in texts.items()}
    group = {i: i for i in texts}

    def smallest(i):
        while group[i] != i:
            i = group[i]
        return i

    holders = {}
    for i in sorted(sets):
        shared = Counter(j for shingle in sets[i] for j in holders.get(shingle, ()))
        for j, both in shared.items():
            if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((smallest(i), smallest(j)))
                group[b] = a
        for shingle in sets[i]:
            holders.setdefault(shingle, []).append(i)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.near_duplicate_groups(spark, tables("odd")).collect()}
    assert found == {i: (len(sets[i]), smallest(i), smallest(i) == i) for i in texts}
    assert not all(kept for _, _, kept in found.values())


def test_counts_behind_content_rules(spark, texts):
    found = {r.doc_id: r for r in jobs.content_documents(spark, tables("odd")).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        times = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if times[tuple(words[i : i + 5])] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words, row.base_failed) == (sum(lines.values()) - len(lines), len(repeated), failed)
        assert not (failed and row.kept)
    assert any(row.kept for row in found.values())


def test_likelihoods_by_single_tokens(spark, texts):
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(token for i, own in tokens.items() if not held_out[i] for token in own)
    total = sum(counts.values())
    found = {r.doc_id: r for r in jobs.text_likelihoods(spark, tables("odd")).collect()}
    assert found.keys() == texts.keys()
    for i, own in tokens.items():
        row = found[i]
        expected = (held_out[i], len(own), sum(counts[t] > 0 for t in own), total)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == expected
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert row.base_score == pytest.approx(base, rel=1e-9)
    unseen = [row for row in found.values() if row.held_out]
    assert sum(row.score for row in unseen) > sum(row.base_score for row in unseen)


def test_languages(spark):
    """Texts are in the language declared for them, but for a few that are too short or hardly hold letters."""
    declared = {r.doc_id: r.lang for r in read_table(spark, tables("sf0.01"), "documents").collect()}
    found = jobs.document_languages(spark, tables("sf0.01")).collect()
    assert len(found) == len(declared)
    assert sum(r.language == declared[r.doc_id] for r in found) >= 0.99 * len(found)
    pages = {r.page_id: re.search(r'lang="(\w+)', r.html)[1] for r in read_table(spark, tables("sf0.01"), "pages").collect()}
    found = jobs.page_languages(spark, tables("sf0.01")).collect()
    assert len(found) == len(pages) and sum(r.language == pages[r.page_id] for r in found) >= 0.99 * len(found)


def test_any_number_of_languages(spark):
    """300 made-up languages, each with words of its own and four texts, one of them declared as another language."""
    draw = random.Random(5)
    codes = [a + b for a in "abcdefghijklmno" for b in "abcdefghijklmnopqrst"]
    rows = []
    for i, code in enumerate(codes):
        words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzäöüéñ", k=6)) for _ in range(12)]
        rows += [(code, " ".join(draw.choices(words, k=80)), code if copy < 3 else codes[i - 1]) for copy in range(4)]
    found = language.identify(spark.createDataFrame(rows, "id string, text string, lang string"), "id", "text", declared=F.col("lang")).collect()
    assert len(found) == 4 * len(codes)
    assert sum(r.language == r.id for r in found) >= 0.98 * len(found)
