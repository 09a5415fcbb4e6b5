"""Jobs over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import (
    contamination,
    line_dedup,
    mixing,
    near_duplicates,
    page_text,
    personal_data,
    quality,
    token_files,
    web_archives,
)

#: Closes a document in token files.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    documents = _table(spark, folder, "documents")
    return quality.judge_documents(documents, quality.fit_forest(documents, _table(spark, folder, "labels")))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = contamination.find_benchmark_words(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark")
    )
    items = F.array_sort("found.items")
    return found.select(
        "document.doc_id",
        "found.n_words",
        F.size("found.hits").cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
        items.alias("items"),
    )


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _join_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the basic kinds and all spans."""
    basic = personal_data.KINDS[:4]
    found = _table(spark, folder, "documents").select("doc_id", personal_data.personal_spans("text").alias("spans"))
    return found.select(
        "doc_id",
        *[F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(_join_spans(_of_kinds(*basic)), 256).alias("base_sha256"),
        _join_spans(F.col("spans")).alias("spans"),
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class, text and number of similar texts of every document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))


def dedupe_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every document without the lines that repeat an earlier one."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents).select("document.doc_id", "text", "n_lines", "n_dropped")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    plan = mixing.plan_mix(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "draws")


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and list the records read back from them."""
    records = web_archives.read_archives(spark, web_archives.write_archives(_table(spark, folder, "pages")))
    page = lambda record: F.regexp_extract(record, "^urn:page:(.*)$", 1).try_cast("long")
    revisit = F.col("type") == "revisit"
    return records.select(
        page(F.col("record_id")).alias("page_id"),
        F.when(revisit, F.col("http_length")).otherwise(F.length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page(F.col("refers_to")).alias("refers_to"),
    )


def tokenize_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to token files and list them as read back: place in the stream of all
    tokens, length and checksum.  ``tokenizer`` defaults to a file in the folder TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    read = token_files.read_token_files(token_files.write_token_files(_table(spark, folder, "documents"), tokenizer, END_ID))
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
