"""A corpus pipeline: from raw documents to sub-word ids, stage by stage.

Every stage takes the documents that the one before it left and returns documents with the same
columns; the last adds their piece ids. ``run`` writes each stage's result as Parquet and reads
it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulse.llm import jaccard_join, line_dedup, mixing, quality_rules, sentence_pieces
from pulse.session import run_folder, table_path


def reject_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break a quality rule, or whose host mostly does, go."""
    judged = quality_rules.judge_documents(docs).where("kept")
    return judged.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Runs of lines that an earlier document has go, and so do documents left without text.
    ``n_chars`` follows the new text."""
    cut = line_dedup.drop_repeated_lines(docs).where("n_removed_lines = 0 or trim(text) <> ''")
    n_chars = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays."""
    gone = (jaccard_join.near_duplicates(docs, words=5, threshold=80)
            .where("component_id <> doc_id").select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Small sources are read up to twice, so that the largest weighs less; none loses a
    document."""
    return mixing.mix_sources(docs, max_epochs=2.0).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as sub-word ids."""
    return sentence_pieces.encode_texts(docs, sentence_pieces.read_vocabulary())


STAGES = [
    ("quality rules", reject_bad_documents),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_near_copy),
    ("source mixture", mix_sources),
    ("sub-word ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's result."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
