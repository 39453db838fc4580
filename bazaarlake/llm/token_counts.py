"""Token totals by source, language and tokenizer version, maintained from changes.

Totals are sums, so a change needs no recount: a new document adds its tokens, a
deleted one takes them away, and a revised count does both. Every batch of changes is
summed to one signed row per group and appended to the store. A batch counts once its
id stands in the commit table, and only its first commit counts; a batch that is sent
again, or whose first try was cut off, changes nothing.

Defined results: NULL sources, languages and counts form groups or count as 0; groups
whose documents are all gone disappear; an empty store has no totals.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm.bpe import encoder

GROUP = ["source", "lang", "tokenizer"]
DELTAS = "batch_id string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"
COMMITS = "batch_id string, attempt string, committed_at timestamp"


def count_tokens(docs: DataFrame, tokenizer_file: str, version: str, text: str = "text") -> DataFrame:
    """Each document with `n_tokens` and the version of the `tokenizer` that counted them."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(spec.value)
        for batch in batches:
            yield pd.Series([len(own.encode(t)) // 4 for t in batch], dtype="int64")

    return docs.withColumn("n_tokens", counted(F.col(text))).withColumn("tokenizer", F.lit(version))


class TokenRollup:
    """The additive totals kept in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.deltas, self.commits = spark, f"{folder}/deltas", f"{folder}/commits"
        for path, schema in ((self.deltas, DELTAS), (self.commits, COMMITS)):
            spark.createDataFrame([], schema).write.mode("append").parquet(path)

    def _committed(self) -> DataFrame:
        """The attempt that counts for each batch: its first commit."""
        rows = self.spark.read.schema(COMMITS).parquet(self.commits)
        return rows.groupBy("batch_id").agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))

    def commit(self, batch_id: str, added: DataFrame | None = None, removed: DataFrame | None = None) -> bool:
        """Applies a batch and tells whether it was new.

        `added` and `removed` hold counted documents: inserts stand in the first,
        deletes in the second with the counts they had, revised documents in both.
        """
        if not self._committed().where(F.col("batch_id") == batch_id).isEmpty():
            return False
        signed = [
            rows.select(*GROUP, F.lit(sign).alias("documents"), (sign * F.coalesce("n_tokens", F.lit(0))).alias("tokens"))
            for rows, sign in ((added, 1), (removed, -1))
            if rows is not None
        ]
        if not signed:
            raise ValueError("a batch needs added or removed documents")
        changes = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
        attempt = uuid.uuid4().hex
        summed = changes.groupBy(*GROUP).agg(F.sum("documents").cast("long").alias("documents"), F.sum("tokens").cast("long").alias("tokens"))
        named = summed.select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), "*")
        named.write.mode("append").parquet(self.deltas)
        done = self.spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at"))
        done.write.mode("append").parquet(self.commits)
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of each source, language and tokenizer version."""
        deltas = self.spark.read.schema(DELTAS).parquet(self.deltas)
        counted = deltas.join(self._committed(), ["batch_id", "attempt"], "left_semi")
        sums = counted.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 or tokens <> 0")
