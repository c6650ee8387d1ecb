"""Rides and weather reports as two streams that meet whenever the later of them arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.facts import ride_extract
from tripmart.sources.schemas import SOURCE_SCHEMAS
from tripmart.sources.storage import read_batches, write_batch
from tripmart.sources.tables import Sources
from tripmart.sources.weather import UNKNOWN_WEATHER_SK, ingest_weather_files, weather_classify
from tripmart.streaming.jobs import read_stream, run_to_end

PLACE = ["start_zipcode", "report_date", "report_hour"]


class StreamingRideWeather:
    """Gives each ride the report of its start zipcode and hour, however much later either of them arrives.

    A join in streaming state would forget rides behind its watermark, or keep
    all of them in the executors. Here what has arrived is stored instead. One
    query reads both streams, so each micro-batch is a set of new rides and new
    reports: new rides are matched with all reports so far, new reports with
    the earlier rides of their days. Every pair meets once, in the batch of its
    later half. Outputs lie under their batch's id, so a batch that is repeated
    after a failure replaces its own.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str):
        self.spark, self.src, self.root = spark, Sources(spark, source_dir), root

    def _stored(self, name: str, before: int | None = None) -> DataFrame | None:
        return read_batches(self.spark, f"{self.root}/{name}", before, numbered=True)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rides = ride_extract(batch.where("ride is not null").select("ride.*"), self.src.locks, self.src.stations,
                             self.src.subscriptions)
        rides = rides.select("rideid", "start_zipcode", F.to_date("starttime").alias("report_date"),
                             F.hour("starttime").alias("report_hour"))
        write_batch(self.spark, f"{self.root}/rides", batch_id, rides.repartition("report_date").sortWithinPartitions("report_date"))
        files = batch.where("file is not null").select("file.*").dropDuplicates(["path"])
        earlier_reports = self._stored("reports", batch_id)
        if earlier_reports is not None:
            files = files.join(earlier_reports.select("path"), "path", "left_anti")
        reports = ingest_weather_files(files)
        types = weather_classify(reports).select(F.col("zipcode").alias("start_zipcode"), "report_date", "report_hour", "weather_sk")
        named = reports.withColumnRenamed("zipcode", "start_zipcode").join(types, PLACE)
        write_batch(self.spark, f"{self.root}/reports", batch_id, named.select("path", *PLACE, "weather_sk", "main_condition", "temp_kelvin"))

        new_rides = self._stored("rides", batch_id + 1).where(F.col("batch") == batch_id)
        all_reports = self._stored("reports", batch_id + 1)
        matched = new_rides.drop("batch").join(all_reports.drop("batch"), PLACE)
        earlier_rides, new_reports = self._stored("rides", batch_id), all_reports.where(F.col("batch") == batch_id)
        first, last = new_reports.agg(F.min("report_date"), F.max("report_date")).first()
        if earlier_rides is not None and first is not None:
            # Rides are stored by day, so only those of the new reports' days are read.
            waiting = earlier_rides.drop("batch").where(F.col("report_date").between(F.lit(first), F.lit(last)))
            matched = matched.unionByName(waiting.join(new_reports.drop("batch"), PLACE))
        write_batch(self.spark, f"{self.root}/matched", batch_id, matched.select("rideid", "weather_sk", "main_condition", "temp_kelvin"))

    def run(self, max_files: int | None = None) -> None:
        """Process what has arrived in both streams since the last run."""
        one = lambda table, name: read_stream(self.spark, self.src.source_dir, table, max_files).select(
            F.struct("*").alias(name))
        kind = lambda table: F.lit(None).cast(SOURCE_SCHEMAS[table])
        both = one("bike_rides", "ride").withColumn("file", kind("weather_files")).unionByName(
            one("weather_files", "file").withColumn("ride", kind("bike_rides")))
        run_to_end(both, f"{self.root}/checkpoint", self.handle)

    def result(self) -> DataFrame:
        """``rideid, weather_sk, main_condition, temp_kelvin`` of every ride so far; 4 and NULLs where no report has come."""
        columns = ["rideid", "weather_sk", "main_condition", "temp_kelvin"]
        matched = self._stored("matched")
        if matched is None:
            return self.spark.createDataFrame([], "rideid bigint, weather_sk bigint, main_condition string, temp_kelvin double")
        rest = self._stored("rides").select("rideid").join(matched.select("rideid"), "rideid", "left_anti").select(
            "rideid", F.lit(UNKNOWN_WEATHER_SK).cast("bigint").alias("weather_sk"),
            F.lit(None).cast("string").alias("main_condition"), F.lit(None).cast("double").alias("temp_kelvin"))
        return matched.select(columns).unionByName(rest)
