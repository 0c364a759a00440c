"""Clean a corpus of documents and encode it, in stages that are each written and read again.

Every stage is a function of (spark, docs, sf_dir): the session, the documents that the stage
before it kept, and the folder of the source tables. All but the last return documents.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flightmart.llm import decontaminate, jaccard, line_dedup, quality_rules, unigram
from flightmart.session import checkpoint_root, new_run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality rules score below 0.3."""
    checkpoint_root(spark)
    model = quality_rules.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.keep_good(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines with 50 words or more that an earlier document has."""
    checkpoint_root(spark)
    return line_dedup.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    checkpoint_root(spark)
    return jaccard.keep_one_of_each(docs, size=5, percent=80)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that have 5% or more of their words from the benchmark."""
    return decontaminate.remove_contaminated(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left to token ids; TOKENIZER_DIR names the folder of the model file."""
    model = unigram.load_model(str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    return unigram.encode_documents(docs, model)


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark", remove_benchmark_text),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
