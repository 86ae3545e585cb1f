"""The operators applied to whole tables; each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.decontamination import benchmark_passages
from reelhouse.llm.html_text import extract_text
from reelhouse.llm.language_id import identify_languages
from reelhouse.llm.near_duplicates import near_duplicates
from reelhouse.llm.nearest import nearest_neighbours
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.site_quality import document_quality
from reelhouse.llm.substring_dedup import remove_repeated_passages
from reelhouse.llm.text_outliers import judge_texts
from reelhouse.llm.toxicity import score_toxicity, toxicity_model
from reelhouse.llm.url_trust import Rule, judge_urls
from reelhouse.llm.whitening import whiten

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies, on pairs of neighbouring words."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle=2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 is held out from learning."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity_model(docs.where(_fold(5) != 0), labels.where(_fold(5) != 0))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; fold 2 of 4 is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    found = identify_languages(docs, docs.where(_fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of 13 words or more that an earlier document has."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents")).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by address rules and host trust."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every crawled page."""
    return extract_text(_table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the place of the passage."""
    return benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; its source is the site and its language the section."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", F.col("source").alias("site"), F.col("lang").alias("section"))
    return document_quality(docs, _table(spark, tables_dir, "labels"))


def text_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document, and whether it is fit for training beside others of its language and source."""
    return judge_texts(_table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the eight leading principal components, scaled to unit variance."""
    return whiten(_table(spark, tables_dir, "embeddings"))
