"""Intermediate tables, written to the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bazaarlake.plans.workspace import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written as Parquet and read back.

    Cuts the lineage, so that a lost executor costs no recomputation and each
    reader scans only the columns it needs.
    """
    path = f"{new_work_dir(df.sparkSession, 'llm')}-{label}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
