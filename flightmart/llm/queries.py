"""The corpus queries: each reads the tables it needs and returns its operator's full result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import (
    decontaminate,
    importance,
    jaccard,
    language,
    line_dedup,
    minhash,
    quality_rules,
    sharding,
    simhash,
    token_files,
    unigram,
    url_filter,
)
from flightmart.session import checkpoint_root, new_run_folder

#: 40 shards: four regions with two racks of five shards each.
SHARD_TREE = sharding.even_tree(regions=4, racks=2, shards=5)

#: Verdicts that hold whatever the URL classifier says.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
             "org/fr/": "allow"}


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard of 40, its slot there, and its shard once there is one more."""
    rows = sharding.assign_shards(_table(spark, source_dir, "documents"), SHARD_TREE)
    grown = sharding.place(rows, "doc_id", sharding.add_shard(SHARD_TREE), "grown_")
    return grown.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                        "slot", "grown_shard", "region", "rack")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are.

    For documents whose id is divisible by 100, ``n_near`` counts the documents whose fingerprints
    are as near as those of near copies, themselves included.
    """
    rows = simhash.compare_edits(_table(spark, source_dir, "documents")).checkpoint()
    asked = F.col("doc_id") % 100 == 0
    near = simhash.near_counts(rows, rows.where(asked))
    return rows.join(near, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        "near_edited", "near_next", F.when(asked, F.col("n_near")).alias("n_near"))


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document shares with the benchmark, and whether that is 5% of its words."""
    found = decontaminate.benchmark_overlap(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
        .alias("contaminated"), "longest", "longest_at")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one part of all, dealt by its id's CRC-32."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to files, and describe each document as read back.

    The environment variable TOKENIZER_DIR names the folder with the tokenizer's file.
    """
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, source_dir, "documents"), path, tokenizer)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language; a quarter of the documents takes no part in learning."""
    docs = _table(spark, source_dir, "documents")
    held_out = _held_out(4, 2)
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.predict_languages(docs, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    model = url_filter.train(url_filter.example_labels(spark))
    return url_filter.judge_urls(_table(spark, source_dir, "pages"), model, URL_RULES)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents takes no part in learning."""
    docs = _table(spark, source_dir, "documents")
    held_out = _held_out(5, 0)
    model = quality_rules.train(docs, _table(spark, source_dir, "labels").where(~held_out))
    return quality_rules.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SentencePiece ids and the text decoded from them.

    The environment variable TOKENIZER_DIR names the folder with the model file.
    """
    model = unigram.load_model(str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    encoded = unigram.encode_documents(_table(spark, source_dir, "documents"), model)
    return unigram.decode_documents(encoded, model).withColumn("n_ids", F.size("ids"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the runs of lines that an earlier one has."""
    return line_dedup.drop_repeated_lines(_table(spark, source_dir, "documents"))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies."""
    return jaccard.near_duplicates(_table(spark, source_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each document resembles the benchmark, and the tenth drawn for it."""
    return importance.resample(_table(spark, source_dir, "documents"),
                               _table(spark, source_dir, "benchmark"))


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies by word pairs, and whether it is the one to keep."""
    return minhash.near_duplicates(_table(spark, source_dir, "documents"))
