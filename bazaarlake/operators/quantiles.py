"""Exact interpolated quantiles without gathering a column into one task.

The q-quantile of n sorted values x0 <= ... <= x(n-1) is
x[floor(h)] + (h - floor(h)) * (x[ceil(h)] - x[floor(h)]) with h = (n - 1) q.
Approximate quantiles a little below and above q narrow each column down to a range
that holds both positions. Values below the range are only counted, and those above it
left out; the few inside are counted by value and ranked. Decimal columns are
interpolated in exact decimal arithmetic, others in double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bazaarlake.operators.ranking import global_running_total

EXACT = "decimal(38,10)"
#: How far the range reaches to either side of the level: ten times the error of the approximate quantiles.
MARGIN, ACCURACY = 0.001, 10_000
#: Columns with fewer values are ranked whole: the margin would be less than a few positions.
FEW_VALUES = 5_000


def _ranges(df: DataFrame, specs: list[tuple[str, str, float]]) -> DataFrame:
    """One row: for each of `specs` the number `n` of values and the range to search, NULL where it is open."""
    found = []
    for _, col, level in specs:
        near = F.percentile_approx(F.col(col).cast("double"), [max(level - MARGIN, 0.0), min(level + MARGIN, 1.0)], ACCURACY)
        many = F.count(col) >= FEW_VALUES
        found.append(F.struct(F.count(col).alias("n"), F.when(many, near[0]).alias("low"), F.when(many, near[1]).alias("high")))
    return df.agg(F.array(*found).alias("_ranges"))


def exact_quantiles(df: DataFrame, specs: list[tuple[str, str, float]]) -> DataFrame:
    """One row with a column per (output name, input column, level) in `specs`.

    NULL inputs are ignored; a column without values gives NULL. Decimal inputs
    give decimal(38,10) results, other inputs doubles. `df` is read twice, so pass a
    stored table if its rows are costly to compute.
    """
    is_decimal = [isinstance(df.schema[col].dataType, DecimalType) for _, col, _ in specs]
    entries = []
    for i, (_, col, _) in enumerate(specs):
        exact = F.col(col) if is_decimal[i] else F.lit(None)
        entries.append(
            F.struct(F.lit(i).alias("_m"), exact.cast(EXACT).alias("_d"), F.col(col).cast("double").alias("_x"), F.get("_ranges", F.lit(i)).alias("_range"))
        )
    stacked = df.crossJoin(F.broadcast(_ranges(df, specs))).select(F.inline(F.array(*entries)))  # one row of ranges
    low, high = F.col("_range.low"), F.col("_range.high")
    inside = low.isNull() | (F.col("_x") >= low)
    counted = (
        stacked.where(F.col("_x").isNotNull() & (high.isNull() | (F.col("_x") <= high)))
        .select("_m", F.col("_range.n").alias("_n"), inside.alias("_in"), F.when(inside, F.col("_d")).alias("_d"), F.when(inside, F.col("_x")).alias("_x"))
        .groupBy("_m", "_n", "_in", "_d", "_x")
        .agg(F.count("*").alias("_c"))
    )
    # False sorts first: the one row that counts all values below the range.
    ranked = counted.withColumn("_end", F.sum("_c").over(Window.partitionBy("_m").orderBy("_in", "_d", "_x")))

    ends, values = [], []
    for i, (name, _, level) in enumerate(specs):
        kind, value = (EXACT, "_d") if is_decimal[i] else ("double", "_x")
        h = (F.col("_n") - 1).cast(kind) * F.lit(Decimal(repr(level)) if is_decimal[i] else level).cast(kind)

        def at(position: Column) -> Column:
            covers = F.col("_in") & (F.col("_end") > position) & (F.col("_end") - F.col("_c") <= position)
            return F.max(F.when((F.col("_m") == i) & covers, F.col(value)))

        part = F.max(F.when(F.col("_m") == i, h - F.floor(h)))
        ends += [at(F.floor(h)).alias(f"_low{i}"), at(F.ceil(h)).alias(f"_high{i}"), part.alias(f"_part{i}")]
        first, last, share = (F.col(f"_{end}{i}") for end in ("low", "high", "part"))
        missed = share.isNotNull() & (first.isNull() | last.isNull())
        error = F.raise_error(F.lit(f"{name} lies outside its approximate range")).cast(kind)
        values.append(F.when(missed, error).otherwise((first + share * (last - first)).cast(kind)).alias(name))
    return ranked.agg(*ends).select(*values)


def exact_quantiles_by(df: DataFrame, group: str, specs: list[tuple[str, str, float]]) -> DataFrame:
    """`group` and a double column per (output name, input column, level) in `specs`, for every group with values.

    All groups are ranked together, so one that holds most rows is spread over many tasks.
    """
    entries = [F.struct(F.lit(i).alias("_m"), F.lit(q).alias("_q"), F.col(col).cast("double").alias("_x")) for i, (_, col, q) in enumerate(specs)]
    stacked = df.select(F.col(group).alias("_g"), F.inline(F.array(*entries))).where("_x is not null")
    counted = stacked.groupBy("_g", "_m", "_q", "_x").agg(F.count("*").alias("_c"))
    ranked = global_running_total(counted, [F.col("_g"), F.col("_m"), F.col("_x")], "_c", "_end")
    sizes = ranked.groupBy("_g", "_m").agg(F.sum("_c").alias("_n"), F.min(F.col("_end") - F.col("_c")).alias("_first"))
    h, end = (F.col("_n") - 1) * F.col("_q"), F.col("_end") - F.col("_first")

    def at(position: Column) -> Column:
        return F.max(F.when((end > position) & (end - F.col("_c") <= position), F.col("_x")))

    ends = ranked.join(sizes, ["_g", "_m"]).groupBy("_g", "_m").agg(
        at(F.floor(h)).alias("_lo"), at(F.ceil(h)).alias("_hi"), F.max(h - F.floor(h)).alias("_part")
    )
    value = F.col("_lo") + F.col("_part") * (F.col("_hi") - F.col("_lo"))
    out = [F.max(F.when(F.col("_m") == i, value)).alias(name) for i, (name, _, _) in enumerate(specs)]
    return ends.groupBy(F.col("_g").alias(group)).agg(*out)
