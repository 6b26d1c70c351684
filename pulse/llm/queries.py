"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulse.llm import (chat_format, exact_dedup, jaccard_join, lexical_search, license_scan,
                       line_dedup, mixing, quality_model, quality_rules, secret_scan, sentence_pieces,
                       sharding)
from pulse.llm.columns import kept_on_disk
from pulse.session import table_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of all with the same text, the largest id."""
    return exact_dedup.exact_duplicates(_documents(spark, root), largest=True)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place already has."""
    return line_dedup.drop_repeated_lines(_documents(spark, root))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The reading plan of a mixture that repeats no source more than twice: a row for each time
    a document is read, with its place in the order."""
    return mixing.mix_sources(_documents(spark, root)).select("doc_id", "source", "epoch", "position")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of texts that share nine tenths of their three-word runs."""
    return jaccard_join.near_duplicates(_documents(spark, root), words=3, threshold=90)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, with its host's failures taken into account."""
    measured = quality_rules.measures(_documents(spark, root), columns=["doc_id", "source"])
    return quality_rules.judge(kept_on_disk(measured)).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "host_failed")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A learned quality score of every document. A quarter of the ids, by their hash, is held
    out of training, so that accuracy can be measured on them."""
    docs = _documents(spark, root)
    held_out = lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2,
                                         F.lit(False))
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out(F.col("doc_id")))
    scored = quality_model.score_quality(docs, quality_model.fit_quality_model(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def chat_turns(spark: SparkSession, root: str) -> DataFrame:
    """Every turn of every conversation with its recovered role, rendered for training."""
    return chat_format.format_chats(spark.read.parquet(table_path(root, "conversations")))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Sub-word ids of every document, and whether they decode to the same text."""
    return sentence_pieces.encode_texts(_documents(spark, root), sentence_pieces.read_vocabulary())


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of equal row counts, cut from a curve through language, source and size."""
    return sharding.curve_shards(_documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan.scan_licenses(_documents(spark, root))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, as leads to leaked test texts."""
    return lexical_search.search(_documents(spark, root),
                                 spark.read.parquet(table_path(root, "benchmark")), k=50)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document, by pattern and by character models."""
    return secret_scan.scan_secrets(_documents(spark, root))
