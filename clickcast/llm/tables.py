"""The corpus operators applied to a folder of Parquet tables, one function for each job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm import (
    decontamination,
    language,
    line_duplicates,
    line_labels,
    near_duplicates,
    ngram_model,
    packing,
    quality_classifier,
    repeated_passages,
    url_filter,
    window_packing,
)
from clickcast.sources.tables import read_table


#: The crawl's standing decisions on hosts and paths; the longest rule that fits wins.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is to be crawled, by rule or by its likeness to URLs that rules judge."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "url_score")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names, by default one of words."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token pieces lie in training sequences of 4096 tokens."""
    pieces = packing.tokenize(read_table(spark, tables_dir, "documents"), tokenizer_file())
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def short_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training windows of 1024 tokens, with few documents cut and no padding."""
    return window_packing.pack_windows(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), keep_ids=False
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is a passage of ten or more words of a benchmark item."""
    found = decontamination.find_passages(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark")
    )
    items = F.array_sort(F.array_distinct("passages.item_id"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and the one document kept of it."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _fold(count: int):
    """A document's fold by its id, the same wherever the table is read."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labelled ones."""
    documents, held_out = read_table(spark, tables_dir, "documents"), _fold(3) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = quality_classifier.quality_scores(documents.select("doc_id", "text"), labels)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def content_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents consist of content rather than boilerplate, repetition or next to nothing."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    field = line_labels.train(documents, read_table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return line_labels.judge(documents, field).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("is_content")).alias("kept"), "content_share",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, and whether it could be told."""
    found = language.identify(
        read_table(spark, tables_dir, "documents"), "doc_id", "text", declared=F.col("lang"), host=F.col("source")
    )
    return found.withColumn("kept", F.col("language").isNotNull())


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each web page by its text, markup, address and host."""
    pages = read_table(spark, tables_dir, "pages")
    body = F.regexp_replace("html", "(?is)<(script|style)\\b.*?</\\1>|<!--.*?-->|<[^>]*>|&[#a-z0-9]+;", " ")
    return language.identify(
        pages.withColumn("body", body), "page_id", "body",
        declared=F.regexp_extract("html", "(?i)<html[^>]*\\blang=[\"']?([a-z-]+)", 1),
        address=language.address_code(F.col("url")), host=url_filter.split_url(F.col("url"))[0],
    )


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that occur in an earlier document or place, which a corpus needs only once."""
    return repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def documents_with_lines_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, with every line that the corpus repeats kept only where it comes first."""
    return line_duplicates.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is by a language model of six sevenths of them."""
    documents, held_out = read_table(spark, tables_dir, "documents"), _fold(7) == 2
    model = ngram_model.train(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
