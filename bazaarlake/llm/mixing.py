"""Mixing the sources of a corpus to target weights.

All sources share a budget of words by weight. None takes more than a set number of
passes over its own words; what it leaves is shared among the others by weight until
every target fits. A source first gives all its documents as many complete passes as its
target holds. The rest is drawn without replacement by Efraimidis-Spirakis sampling: each
document waits an exponential time that is shorter the better its text, and the first in
line are taken until their words fill the target. The document that crosses it gives only
its first words up to there.

No source is sorted as a whole. Waiting times fall into `BUCKETS` buckets of equal
chance; word counts by source and bucket, added up in order, tell the one bucket in which
a source's target ends, and only that bucket's documents are ranked.

Only DataFrame functions run here. Waiting times come from a hash of the document, so a
rerun takes the same ones. Defined results: a NULL or empty text has size 0 and gives
nothing; documents without a source are a source of their own, last in order; repeated
rows are taken each on their own; an empty table gives no rows. Columns of the input other
than key and source are not carried along.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlake.llm.scratch import stored
from bazaarlake.operators.ranking import global_row_number

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MOST_PASSES = 2
BUCKETS = 1 << 16
BLANKS = " \t\n\x0b\f\r"
LEAST_QUALITY = 0.05


def word_count(text: str) -> Column:
    """Words between white space; 0 for a NULL text."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))).cast("long")


def text_quality(text: str) -> Column:
    """The share of letters and white space in a text: low for tables, markup and noise."""
    noise = F.length(F.regexp_replace(text, "[\\p{L}\\s]+", ""))
    return F.coalesce(F.greatest(F.lit(LEAST_QUALITY), 1 - F.try_divide(noise, F.length(text))), F.lit(LEAST_QUALITY))


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, budget_share: float = BUDGET_SHARE, most_passes: int = MOST_PASSES) -> DataFrame:
    """`sources` (source, source_size) with the `target` of each; `weights` repeat over the sources in order.

    Words for one unit of weight rise from step to step as full sources drop out. Each
    step brings two sums to the driver.
    """
    order = global_row_number(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    shares = stored(order.select("source", "source_size", weight.alias("weight")), "shares")
    limit = F.col("source_size") * most_passes
    total, free = shares.agg(F.sum("source_size"), F.sum("weight")).first()
    budget, level, before = budget_share * (total or 0), 0.0, None
    while free and level != before:
        before, level = level, max(level, budget / free)
        full = F.col("weight") * F.lit(level) >= limit
        taken, free = shares.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        budget = budget_share * total - (taken or 0)
    return shares.select("source", "source_size", F.least(F.col("weight") * F.lit(level), limit.cast("double")).alias("target"))


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: Sequence[int] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    most_passes: int = MOST_PASSES,
    seed: int = 7,
) -> DataFrame:
    """Per document: `key`, `source`, `size` in words, its source's `source_size` and `target`, and the words `taken`."""
    chance = (F.pmod(F.xxhash64(F.lit(seed), key, text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"), (-F.ln(chance) / text_quality(text)).alias("wait")
    )
    sized = stored(sized.withColumn("bucket", F.floor((1 - F.exp(-F.col("wait"))) * BUCKETS)), "sizes")

    buckets = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "buckets")
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget_share, most_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes).withColumn("rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    lines = buckets.withColumn("before", so_far - F.col("words")).withColumnRenamed("source", "of")
    inside = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))
    plan = stored(
        targets.join(lines, F.col("source").eqNullSafe(F.col("of")) & inside, "left").select(
            F.col("source").alias("of"), "source_size", "target", "passes", "rest", F.col("bucket").alias("last_bucket"), "before"
        ),
        "plan",
    )

    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
    at_end = F.coalesce(F.col("bucket") == F.col("last_bucket"), F.lit(False))
    in_line = Window.partitionBy("source").orderBy("wait", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(in_line), F.lit(0))
    ranked = planned.where(at_end).withColumn("drawn", F.greatest(F.lit(0), F.least(F.col("size"), room)))
    others = planned.where(~at_end).withColumn("drawn", F.when(F.col("bucket") < F.col("last_bucket"), F.col("size")).otherwise(0))
    return ranked.unionByName(others).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("drawn")).alias("taken")
    )
