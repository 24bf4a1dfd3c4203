"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder
of the source tables.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import session
from pricelens.llm import jobs, lines, minhash, packing, quality, tiling
from pricelens.llm.columns import free_name
from pricelens.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality network holds for good; those it rejects go.

    NULL and empty texts are judged as no text.  Repeated rows are judged alike.
    """
    network = jobs.quality_network(docs, read_table(spark, source_dir, "labels"))
    score = free_name(docs, "score")
    return quality.score_quality(docs, network, score).where(F.col(score) >= 0.5).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that many sources carry; those that were nothing else go.

    NULL and empty texts stay as they are.  Rows that repeat an id are each cut.
    """
    removed = free_name(docs, "removed")
    cut = lines.without_boilerplate(docs, count=removed).where((F.col(removed) == 0) | (lines.trimmed(F.col("text")) != ""))
    length = F.when(F.col(removed) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words.

    Texts without words are alike to none and stay; of rows that repeat an id, one stays.
    """
    return minhash.without_near_duplicates(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; NULL and empty texts hold none."""
    return tiling.without_leaks(docs, read_table(spark, source_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of the documents, in pieces that fill sequences of 2048; no text gives an end alone."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored for the next."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = session.stored(stage(spark, docs, source_dir))
    return docs
