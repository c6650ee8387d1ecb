"""Reading the operational tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.schemas import SOURCE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    The declared schema is applied to the Parquet scan, so a file with extra
    columns is pruned at the reader and a missing column reads as NULL.
    Column and row pruning reach the scan as usual.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class Sources:
    """The operational tables of one source folder, read lazily."""

    spark: SparkSession
    source_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def rides(self) -> DataFrame:
        return self.table("bike_rides")

    @property
    def locks(self) -> DataFrame:
        return self.table("lock_slots")

    @property
    def stations(self) -> DataFrame:
        return self.table("stations")

    @property
    def riders(self) -> DataFrame:
        return self.table("riders")

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @property
    def vehicles(self) -> DataFrame:
        return self.table("vehicles")

    @property
    def vehicle_service(self) -> DataFrame:
        return self.table("vehicle_service")

    @property
    def lock_service(self) -> DataFrame:
        return self.table("lock_service")

    @property
    def bikelots(self) -> DataFrame:
        return self.table("bikelots")

    @property
    def bike_types(self) -> DataFrame:
        return self.table("bike_types")

    @property
    def weather_files(self) -> DataFrame:
        return self.table("weather_files")

    @property
    def address_changes(self) -> DataFrame:
        return self.table("address_changes")


def broken_keys(df: DataFrame, key: str) -> DataFrame:
    """``<key>, n``: the keys that break the declared key rule, NULL or held by several rows, with their rows.

    Rows are counted before the shuffle, so a hot key costs one row for each task.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col(key).isNull() | (F.col("n") > 1))


def split_key_violations(df: DataFrame, key: str, broken: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows that keep the declared key rule and rows that break it (every copy of a key).

    ``broken`` are its ``broken_keys``, if they are at hand.
    """
    repeated = (broken_keys(df, key) if broken is None else broken).where(F.col(key).isNotNull()).select(key)
    rejected = df.where(F.col(key).isNull()).unionByName(df.join(repeated, key, "left_semi"))
    kept = df.where(F.col(key).isNotNull()).join(repeated, key, "left_anti")
    return kept, rejected
