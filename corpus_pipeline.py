"""Turns a raw document corpus into packed training sequences.

`STAGES` run in order. Each takes the documents that the one before it kept, and its
result is written as Parquet before the next one reads it, so a lost executor or a
restart never goes back further than one stage. All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm import jobs, ngram_join, packing, pii, quality, toxicity
from bazaarlake.llm.scratch import documents, stored


def readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like prose of a known language."""
    measured = stored(quality.measure_quality(docs), "measured")
    return quality.judge_quality(measured, quality.language_references(measured)).where("kept").select(*docs.columns)


def civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(docs, sf_dir))
    return scored.where(F.col("score") < jobs.TOXIC_FROM).select(*docs.columns)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return ngram_join.without_near_copies(docs)


def private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by placeholders."""
    masked = pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))
    return masked.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of equal length: one row per piece with its place."""
    return packing.pack_pieces(packing.token_pieces(docs, jobs.tokenizer_file()))


STAGES = [
    ("quality rules", readable),
    ("toxicity", civil),
    ("near duplicates", distinct),
    ("personal data", private),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`."""
    docs = documents(spark, sf_dir)
    for n, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, sf_dir)
        if n < len(STAGES):
            docs = stored(docs, f"stage-{n}")
    return docs
