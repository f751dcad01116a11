"""Turn raw documents into packed training sequences.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/packed")

Toxic documents go first, then repeated passages of lines, then near copies.
Personal data is masked in what is left, and the texts are packed into
sequences of tokens.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import line_dedup, ngram_join, packing, personal_data, toxicity
from cardlens.llm.batches import documents, file_bytes
from cardlens.sources.tables import read_table


def measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars``, where there is such a column, in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.keep_clean(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return measured(line_dedup.keep_new_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return ngram_join.keep_one_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return measured(personal_data.redact(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    tokenizer = file_bytes(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack_documents(docs, tokenizer)


#: Each stage gets what the one before it kept; all but the last keep the columns of the documents.
STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's result is written to a new folder below the session's
    checkpoint directory, so that a lost executor repeats one stage at most.
    """
    shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
