"""Loading landed files into raw Parquet tables, safely repeatable.

Transactional tables are partitioned by `_partition_month`. A load replaces
exactly the months that have a landed file: months with rows through Spark's
dynamic partition overwrite, header-only months by overwriting that month's
folder with no rows. Months without a file keep their rows. Seeds are replaced
whole, by a new version that readers see once it is complete, so a malformed file costs
no rows. Every load upserts the load manifest, one row per (table, partition),
which is written as a new version so a failed run never leaves it half-written.

A load stopped at any point and run again converges to the same raw rows:
each landed month is overwritten as a unit, nothing is appended.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType
from pyspark.sql.utils import AnalysisException

from bazaarlake.plans.workspace import new_work_dir, run_id
from bazaarlake.sources.csv_files import CSV_NAMES, read_csv_exact, table_path
from bazaarlake.sources.landing import MONTH
from bazaarlake.sources.schemas import SOURCE_COLUMNS, text_schema
from bazaarlake.sources.tables import SEED_TABLES, TRANSACTIONAL_TABLES
from bazaarlake.sources.versions import current_folder, write_version

log = logging.getLogger(__name__)

LOADED_AT = "_loaded_at"
WHOLE = "whole"
MANIFEST_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("partition_key", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("loaded_at", TimestampNTZType(), False),
    ]
)
# Landing files are either Spark folders `_partition_month=YYYY-MM/` or drops
# named `<table>_YYYY-MM.csv`; either may be compressed, with `.gz` after the name.
MONTH_IN_PATH = r"(?:_partition_month=(\d{4}-\d{2})/|_(\d{4}-\d{2})\.csv(?:\.gz)?$)"


def run_timestamp() -> dt.datetime:
    """One zone-less load time for the whole run."""
    return dt.datetime.now()


def _month_of_path(path: F.Column) -> F.Column:
    first = F.regexp_extract(path, MONTH_IN_PATH, 1)
    return F.when(first != "", first).otherwise(F.regexp_extract(path, MONTH_IN_PATH, 2))


def _month_of_row(path: F.Column) -> F.Column:
    """As `_month_of_path` for a file known to have a month, without a pattern search for every row."""
    in_name = F.substring_index(F.regexp_replace(path, r"\.csv(\.gz)?$", ""), "_", -1)
    return F.when(path.contains(f"{MONTH}="), F.substring(F.substring_index(path, f"{MONTH}=", -1), 1, 7)).otherwise(in_name)


def raw_schema(table: str) -> StructType:
    """Schema of a raw table: source columns as text, load time, and month for
    transactional tables."""
    fields = list(text_schema(SOURCE_COLUMNS[table]).fields) + [StructField(LOADED_AT, TimestampNTZType(), True)]
    if table in TRANSACTIONAL_TABLES:
        fields.append(StructField(MONTH, StringType(), True))
    return StructType(fields)


def read_raw_table(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """A raw table with its declared schema (so months stay text); the latest version of a seed."""
    path = f"{raw_dir}/{table}"
    if table in SEED_TABLES:
        path = current_folder(spark, f"{path}/current") or path
    return spark.read.schema(raw_schema(table)).parquet(path)


def read_raw_tables(spark: SparkSession, raw_dir: str, tables: list[str] | None = None) -> dict[str, DataFrame]:
    return {t: read_raw_table(spark, raw_dir, t) for t in (tables or TRANSACTIONAL_TABLES + SEED_TABLES)}


def zoneless(time: dt.datetime) -> Column:
    """The clock time as written, whatever the zones of the session and of the machine."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def landed_months(spark: SparkSession, table_landing_dir: str) -> list[str]:
    """Months that have a landed file (header-only files included).

    The listing runs as a Spark file scan; only the distinct months, one per
    file month, reach the driver.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", CSV_NAMES)
            .option("recursiveFileLookup", True)
            .load(table_landing_dir)
            .select(_month_of_path(F.col("path")).alias(MONTH))
        )
        return sorted(r[0] for r in files.where(F.col(MONTH) != "").distinct().collect())
    except AnalysisException:
        return []


def scan_landing(spark: SparkSession, table_landing_dir: str, table: str, months: list[str], loaded_at: dt.datetime) -> DataFrame:
    """Landed rows of `months` with `_partition_month` from the file path and one load time."""
    rows = read_csv_exact(spark, table_landing_dir, SOURCE_COLUMNS[table], recursive=True)
    rows = rows.select("*", _month_of_row(F.col("_metadata.file_path")).alias(MONTH))
    return rows.where(F.col(MONTH).isin(*months)).select(
        *SOURCE_COLUMNS[table], zoneless(loaded_at).alias(LOADED_AT), MONTH
    )


def read_manifest(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """The latest version of the load manifest (empty when there is none yet)."""
    schema = StructType(list(MANIFEST_SCHEMA.fields) + [StructField("_version", StringType(), True)])
    try:
        versions = spark.read.schema(schema).parquet(manifest_dir)
        latest = versions.agg(F.max("_version").alias("_version"))
        return versions.join(F.broadcast(latest), on="_version", how="left_semi").select(*MANIFEST_SCHEMA.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def upsert_manifest(spark: SparkSession, manifest_dir: str, new_rows: DataFrame) -> DataFrame:
    """Keep the newest row per (table_name, partition_key) and write it as a new version.

    The manifest holds one row per table and month, so it stays small; each run
    writes `<manifest_dir>/_version=<run id>` and readers take the latest.
    """
    old = read_manifest(spark, manifest_dir)
    keys = ["table_name", "partition_key"]
    merged = old.join(new_rows.select(*keys), on=keys, how="left_anti").unionByName(new_rows)
    version = run_id()
    merged.coalesce(1).write.mode("overwrite").parquet(f"{manifest_dir}/_version={version}")
    return read_manifest(spark, manifest_dir)


def _month_counts(spark: SparkSession, raw_dir: str, table: str, months: list[str], loaded_at: dt.datetime) -> dict[str, tuple[int, int]]:
    """(rows, rows written by this run) per chosen month; one row per month reaches the driver."""
    now = zoneless(loaded_at)
    counts = (
        read_raw_table(spark, raw_dir, table)
        .where(F.col(MONTH).isin(*months))
        .groupBy(MONTH)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LOADED_AT) == now).alias("fresh"))
        .collect()
    )
    found = {r[0]: (int(r[1]), int(r[2])) for r in counts}
    return {m: found.get(m, (0, 0)) for m in months}


def load_table_months(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    table: str,
    loaded_at: dt.datetime,
    months: list[str] | None = None,
) -> dict[str, int]:
    """Replace the landed months of one transactional table; return rows per month now.

    `months` narrows the reload to those months (default: every landed month).
    A table without landed files is skipped with a warning. A month whose files
    hold no rows (header only) gets no rows from the partitioned write, so it is
    recognised by having no row with this run's load time and is then replaced by
    an empty partition.
    """
    src = f"{landing_dir}/{table}"
    available = landed_months(spark, src)
    chosen = [m for m in available if months is None or m in set(months)]
    if not chosen:
        log.warning("no landed files for %s%s; table left as it is", table, f" in {months}" if months else "")
        return {}
    rows = scan_landing(spark, src, table, chosen, loaded_at)
    # Landed files belong to one month each, so their rows need no shuffle. Most values are
    # ids and times that hardly repeat within a file: dictionaries of them take long to build.
    (
        rows.write.mode("overwrite")
        .option("parquet.enable.dictionary", False)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(f"{raw_dir}/{table}", compression="zstd")
    )
    counts = _month_counts(spark, raw_dir, table, chosen, loaded_at)
    empty_schema = StructType([f for f in raw_schema(table).fields if f.name != MONTH])
    result = {}
    for month in chosen:
        total, fresh = counts[month]
        if fresh == 0:
            spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(f"{raw_dir}/{table}/{MONTH}={month}")
            total = 0
        result[month] = total
    return result


def load_monthly_partitions(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    manifest_dir: str,
    months: list[str] | None = None,
    tables: list[str] | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Load every transactional table's landed months and upsert the manifest.

    Returns the manifest after the run: (table_name, partition_key, row_count,
    loaded_at), this run's time for months loaded now.
    """
    loaded_at = loaded_at or run_timestamp()
    new_rows = []
    for table in tables or TRANSACTIONAL_TABLES:
        for month, n in load_table_months(spark, landing_dir, raw_dir, table, loaded_at, months).items():
            new_rows.append((table, month, n, loaded_at))
    update = spark.createDataFrame(new_rows, MANIFEST_SCHEMA)
    return upsert_manifest(spark, manifest_dir, update)


def load_seed_snapshots(
    spark: SparkSession,
    seed_dir: str,
    raw_dir: str,
    manifest_dir: str,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Replace each raw seed table whose file is present; keep and warn otherwise.

    A malformed file raises an error and leaves its table as it was.

    Returns the manifest rows of the seeds loaded now (partition_key 'whole').
    """
    loaded_at = loaded_at or run_timestamp()
    new_rows = []
    for table in SEED_TABLES:
        path = table_path(seed_dir, table)
        try:
            rows = read_csv_exact(spark, path, SOURCE_COLUMNS[table])
            rows.schema  # resolves the path now, so a missing file is reported here
        except AnalysisException:
            log.warning("no seed file for %s; raw table left as it is", table)
            continue
        out = rows.select(*SOURCE_COLUMNS[table], zoneless(loaded_at).alias(LOADED_AT))
        written = spark.read.parquet(write_version(out, f"{raw_dir}/{table}")).count()
        new_rows.append((table, WHOLE, int(written), loaded_at))
    update = spark.createDataFrame(new_rows, MANIFEST_SCHEMA)
    upsert_manifest(spark, manifest_dir, update)
    return update


def reload_corrected_months(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    manifest_dir: str,
    months: list[str] | None = None,
) -> DataFrame:
    """Reload the chosen months (default: every landed month) from the current files.

    Returns (table_name, partition_key, row_count) for each month reloaded.
    """
    loaded_at = run_timestamp()
    load_monthly_partitions(spark, landing_dir, raw_dir, manifest_dir, months=months, loaded_at=loaded_at)
    manifest = read_manifest(spark, manifest_dir)
    reloaded = manifest.where(
        (F.col("loaded_at") == zoneless(loaded_at)) & (F.col("partition_key") != WHOLE)
    )
    return reloaded.select("table_name", "partition_key", "row_count")


def load_all(spark: SparkSession, landing_dir: str, seed_dir: str, raw_dir: str, manifest_dir: str) -> DataFrame:
    """Load all monthly files and seeds with one run time; returns the manifest."""
    loaded_at = run_timestamp()
    load_monthly_partitions(spark, landing_dir, raw_dir, manifest_dir, loaded_at=loaded_at)
    load_seed_snapshots(spark, seed_dir, raw_dir, manifest_dir, loaded_at=loaded_at)
    return read_manifest(spark, manifest_dir)


def check_idempotent_load(spark: SparkSession, landing_dir: str, seed_dir: str, raw_dir: str, manifest_dir: str) -> DataFrame:
    """Load everything twice on the same files and compare each raw table as a multiset.

    Digests of the first load's rows (without `_loaded_at`) are kept before the second load
    overwrites them. Returns (table_name, rows_before, rows_after,
    changed_rows); a correct loader gives equal counts and 0 changed rows.
    """
    tables = TRANSACTIONAL_TABLES + SEED_TABLES
    load_all(spark, landing_dir, seed_dir, raw_dir, manifest_dir)
    before = _kept_digests({t: read_raw_table(spark, raw_dir, t).drop(LOADED_AT) for t in tables})
    load_all(spark, landing_dir, seed_dir, raw_dir, manifest_dir)
    return reduce(DataFrame.unionByName, [_compared_digests(t, before[t], _row_digests(read_raw_table(spark, raw_dir, t).drop(LOADED_AT))) for t in tables])


def _kept_digests(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The digests of each table's rows as they are now, written to the session's checkpoint folder."""
    kept = {}
    for name, rows in tables.items():
        path = new_work_dir(rows.sparkSession, "digests")
        digests = _row_digests(rows)
        digests.write.option("parquet.enable.dictionary", False).parquet(path, compression="none")
        kept[name] = rows.sparkSession.read.schema(digests.schema).parquet(path)
    return kept


def _row_digests(rows: DataFrame) -> DataFrame:
    """`digest`, the SHA-256 of each row's columns, NULL unlike an empty text."""
    text = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in sorted(rows.columns)]))
    return rows.select(F.unhex(F.sha2(text, 256)).alias("digest"))


def _compared(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """(table_name, rows_before, rows_after, changed_rows): the last counts rows, with their repeats, in only one of the two."""
    return _compared_digests(table, _row_digests(before), _row_digests(after))


def _compared_digests(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """As `_compared`, from the digests of the rows, so that 32 bytes of each are shuffled, once."""
    both = before.select("digest", F.lit(1).alias("before"), F.lit(0).alias("after")).unionByName(
        after.select("digest", F.lit(0).alias("before"), F.lit(1).alias("after"))
    )
    per_row = both.groupBy("digest").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    return per_row.agg(
        F.coalesce(F.sum("before"), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("after"), F.lit(0)).alias("rows_after"),
        F.coalesce(F.sum(F.abs(F.col("before") - F.col("after"))), F.lit(0)).alias("changed_rows"),
    ).select(F.lit(table).alias("table_name"), "rows_before", "rows_after", "changed_rows")


def check_failed_load(spark: SparkSession, raw_dir: str, manifest_dir: str, loads: Mapping[str, Callable[[], object]]) -> DataFrame:
    """Run loads that ought to fail, one for each raw table, and compare the tables with what they were.

    Returns (table_name, load_failed, rows_before, rows_after, changed_rows), all columns
    compared; a correct loader fails every time and changes no row. A changed load
    manifest raises an error.
    """
    before = _kept_digests({t: read_raw_table(spark, raw_dir, t) for t in loads})
    manifest = read_manifest(spark, manifest_dir).checkpoint(eager=True)
    failed = {}
    for table, load in loads.items():
        try:
            load()
            failed[table] = False
        except (PySparkException, Py4JJavaError) as error:
            log.info("the load of %s failed: %s", table, error)
            failed[table] = True
    now = read_manifest(spark, manifest_dir)
    if all(failed.values()) and _compared("manifest", manifest, now).first()["changed_rows"]:
        raise RuntimeError("a failed load changed the load manifest")
    after = {t: _row_digests(read_raw_table(spark, raw_dir, t)) for t in loads}
    rows = [_compared_digests(t, before[t], after[t]).withColumn("load_failed", F.lit(failed[t])) for t in loads]
    report = reduce(DataFrame.unionByName, rows).select("table_name", "load_failed", "rows_before", "rows_after", "changed_rows")
    return report.checkpoint(eager=True)
