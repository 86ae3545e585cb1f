"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  Stages but the last return
the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.decontamination import benchmark_passages
from reelhouse.llm.near_duplicates import near_duplicates
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.staging import stored
from reelhouse.llm.substring_dedup import remove_repeated_passages
from reelhouse.llm.toxicity import score_toxicity, toxicity_model

#: Passages of this many words that an earlier document has are cut out of later ones.
REPEATED_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is under a half.  The classifier learns from the labelled rows of the raw tables."""
    raw, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    toxic = score_toxicity(docs, toxicity_model(raw, labels)).where("score >= 0.5")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    copies = near_duplicates(docs).where("not kept")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    cut = remove_repeated_passages(docs, REPEATED_WORDS).where("n_removed > 0").alias("cut")
    joined = docs.alias("docs").join(cut, F.col("docs.doc_id") == F.col("cut.doc_id"), "left")
    columns = {name: F.col(f"docs.`{name}`") for name in docs.columns}
    rest = F.col("cut.text")
    if "n_chars" in columns:
        columns["n_chars"] = F.when(rest.isNull(), columns["n_chars"]).otherwise(F.length(rest)).cast(docs.schema["n_chars"].dataType)
    columns["text"] = F.coalesce(rest, columns["text"])
    left = F.col("cut.n_removed").isNull() | (F.col("cut.n_removed") < F.col("cut.n_words"))
    return joined.where(left).select(*(column.alias(name) for name, column in columns.items()))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents without a passage of the benchmark."""
    leaks = benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every remaining document in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
