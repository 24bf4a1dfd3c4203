"""Corpus jobs as ``job(spark, source_dir)`` over a folder of ``<table>.parquet`` files."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import session
from pricelens.llm import alignment, byte_pairs, lines, minhash, packing, quality, secret_scan, suffix_tree, tiling, vectors, warc
from pricelens.sources.tables import read_table


def fold(key: str, folds: int) -> Column:
    """The fold of a row, from a checksum of its id: the same in every run and table."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names, read where the job starts."""
    return tokenizer_bytes(name).decode("utf-8")


def tokenizer_bytes(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return minhash.near_duplicates(read_table(spark, source_dir, "documents"), minhash.Similarity(shingle_size=2))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of a benchmark, with the share they cover of each item."""
    return tiling.leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_duplicates(read_table(spark, source_dir, "embeddings"))


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, without lines that many sources carry."""
    return lines.without_boilerplate(read_table(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of all documents, a tenth of which the model has not seen."""
    scored = suffix_tree.score_texts(read_table(spark, source_dir, "documents"), fold("doc_id", 10) != 0)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), *scored.columns[2:])


def quality_network(docs: DataFrame, labels: DataFrame) -> quality.ByteNetwork:
    """The quality network, fitted to labelled documents outside the held-out fold."""
    known = labels.where(fold("doc_id", 3) != 1).select("doc_id", F.col("quality").alias("label"))
    return quality.train(docs, known)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability that each document is good; a third of them take no part in training."""
    docs = read_table(spark, source_dir, "documents")
    scored = quality.score_quality(docs, quality_network(docs, read_table(spark, source_dir, "labels")))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of passwords, keys and tokens in each document, as counts and digests."""
    found = secret_scan.find_secrets(read_table(spark, source_dir, "documents"))
    base = ("assign", "access", "hex")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        named = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(named, ",")

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 2048 tokens."""
    pieces = packing.pack(read_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list what is read back from them."""
    path = f"{session.checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, source_dir, "pages"), path)
    page = lambda c: F.expr(f"try_cast(substring({c}, {len(warc.PAGE) + 1}) as bigint)")
    return (
        warc.read_archives(spark, path, payloads=False)
        .where("problem is null")
        .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
    )


def aligned_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model meet in each document."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    models = tokenizer_file("byte_bpe_50k.json"), tokenizer_bytes("piece_bpe_32k.model")
    found = alignment.align_documents(read_table(spark, source_dir, "documents"), *models, of_groups=digest)
    return found.withColumnRenamed("groups", "groups_sha256")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the bytes decoded from them."""
    encoded = byte_pairs.encode(read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"), decoded=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
