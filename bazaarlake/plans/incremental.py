"""Rebuilding seller-order rows only for the order months that were reloaded.

Landing puts every row of an order (items, payments, reviews and the order
itself) in that order's purchase month, so a reloaded month changes only the
seller-order rows of orders in that month. Those rows are recomputed; all other
rows are kept from the previous table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.plans.warehouse import Warehouse
from bazaarlake.sources.landing import MONTH
from bazaarlake.sources.loader import WHOLE, read_manifest, read_raw_tables, zoneless
from bazaarlake.sources.tables import TRANSACTIONAL_TABLES


def changed_months(spark: SparkSession, manifest_dir: str, since: dt.datetime) -> list[str]:
    """Months of transactional tables loaded after `since` (one row per month reaches the driver)."""
    m = read_manifest(spark, manifest_dir)
    rows = (
        m.where(
            F.col("table_name").isin(*TRANSACTIONAL_TABLES)
            & (F.col("partition_key") != WHOLE)
            & (F.col("loaded_at") > zoneless(since))
        )
        .select("partition_key")
        .distinct()
        .collect()
    )
    return sorted(r[0] for r in rows)


def incremental_partner_orders(
    spark: SparkSession,
    previous: DataFrame,
    raw_dir: str,
    manifest_dir: str,
    since: dt.datetime,
    out_dir: str,
) -> DataFrame:
    """The seller-order table after recomputing only months loaded since `since`.

    Rows are recomputed for the orders landed in a changed month, from all their raw
    rows, since an order may also stand in another month. A previous row is kept
    when its order lands in unchanged months only; rows of orders that left the raw tables (an emptied or
    corrected file) drop out. Orders are matched by id, not by the row's order
    month: an order exported twice lands in its greatest purchase month while its
    seller-order row is dated by the earliest. Writes the result to `out_dir` as
    the new table version and returns it read back; it equals a full rebuild on
    the current raw tables.
    """
    months = changed_months(spark, manifest_dir, since)
    raw = read_raw_tables(spark, raw_dir)
    in_changed = F.col(MONTH).isin(*months) if months else F.lit(False)
    touched = raw["shop_orders"].where(in_changed).select("order_id").distinct()
    changed_raw = {t: (df.join(touched, on="order_id", how="left_semi") if t in TRANSACTIONAL_TABLES else df) for t, df in raw.items()}
    fresh = Warehouse(spark, changed_raw).table("partner_order_performance")
    unchanged_orders = raw["shop_orders"].where(~in_changed).select("order_id").distinct()
    kept = previous.join(unchanged_orders.join(touched, on="order_id", how="left_anti"), on="order_id", how="left_semi").select(*previous.columns)
    result = kept.unionByName(fresh.select(*previous.columns))
    result.write.mode("overwrite").parquet(out_dir, compression="zstd")
    return spark.read.parquet(out_dir)
