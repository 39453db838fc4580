"""The marketplace's eight source tables as Spark DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

TRANSACTIONAL_TABLES = ["shop_orders", "order_items", "payments", "reviews"]
SEED_TABLES = ["customers", "sellers", "products", "category_translation"]
SOURCE_TABLES = TRANSACTIONAL_TABLES + SEED_TABLES


class ParquetTables(Mapping):
    """`<folder>/<name>.parquet` for each name, opened on first use.

    Opening a Parquet table reads its footers; a job that needs two tables
    opens two. Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, folder: str, names: list[str]) -> None:
        self._spark = spark
        self._folder = folder
        self._names = list(names)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = self._spark.read.parquet(f"{self._folder}/{name}.parquet")
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_source_tables(spark: SparkSession, folder: str, names: list[str] | None = None) -> Mapping[str, DataFrame]:
    """The source tables under `folder` (all eight by default), opened lazily."""
    return ParquetTables(spark, folder, names or SOURCE_TABLES)
