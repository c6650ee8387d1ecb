"""Predictive models trained with Spark MLlib on features built from the rides.

Features come from DataFrame joins and windows; the estimators are MLlib's
distributed ones, so training scales with the cluster. Train and held-out
rows are split by a hash of the ride id, which is stable across runs and
partitionings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import day_of_week_monday0, duration_seconds

# Share of rides held out for scoring, in percent.
HOLDOUT_PERCENT = 20
# Steps after which a regression counts as not converging.
MOST_STEPS = 1000


def holdout_flag(key: str, percent: int = HOLDOUT_PERCENT):
    return F.pmod(F.xxhash64(key), F.lit(100)) < percent


def ride_features(extract_with_weather: DataFrame, locks: DataFrame) -> DataFrame:
    """Valid extracted rides with start station, hour, weekday, weather key and duration."""
    ls = locks.where(F.col("stationid").isNotNull()).select(F.col("lockid").alias("startlockid"), "stationid")
    return (extract_with_weather.where(F.col("starttime") <= F.col("endtime"))
            .join(ls.dropDuplicates(["startlockid"]), "startlockid")
            .select("rideid", "stationid", F.hour("starttime").alias("hour"),
                    day_of_week_monday0(F.col("starttime")).alias("weekday"), "weather_sk",
                    duration_seconds(F.col("starttime"), F.col("endtime")).alias("duration_seconds")))


def ride_duration_model(features: DataFrame) -> DataFrame:
    """Train on the non-held-out rides and score the held-out ones.

    The model is a linear regression of log(1 + seconds) on one-hot start
    station, hour, weekday and weather, which is robust to the long tail of
    multi-day rides. Returns the held-out rides with ``predicted_seconds``.
    """
    df = features.withColumn("label", F.log1p(F.col("duration_seconds").cast("double")))
    cats = ["stationid", "hour", "weekday", "weather_sk"]
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in cats], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, solver="l-bfgs",
                          maxIter=MOST_STEPS)
    train = df.where(~holdout_flag("rideid"))
    test = df.where(holdout_flag("rideid"))
    model = _fitted(Pipeline(stages=[*idx, ohe, vec, lr]), train)
    return (model.transform(test)
            .select("rideid", "stationid", "hour", "weekday", "weather_sk", "duration_seconds",
                    F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_seconds")))


def _fitted(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """The fitted pipeline; raises if its regression, the last stage, stopped before it converged."""
    model = pipeline.fit(rows)
    if model.stages[-1].summary.totalIterations >= MOST_STEPS:
        raise RuntimeError(f"the regression has not converged after {MOST_STEPS} steps")
    return model


def daily_departures(rides: DataFrame, locks: DataFrame) -> DataFrame:
    """Departures per station and day on a gap-free calendar per station (days without rides are 0).

    Each station's days run from its first departure to the day after the
    last departure of any station (the day to forecast): the grid is
    generated per station with ``sequence``, sized like the output.
    """
    ls = locks.where(F.col("stationid").isNotNull()).select(F.col("lockid").alias("startlockid"), "stationid")
    counts = (rides.where(F.col("starttime").isNotNull())
              .join(ls.dropDuplicates(["startlockid"]), "startlockid")
              .groupBy("stationid", F.to_date("starttime").alias("day")).agg(F.count(F.lit(1)).alias("departures")))
    span = counts.groupBy("stationid").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    # Every station's grid ends the day after the last departure anywhere.
    span = span.withColumn("last", counts.agg(F.max("day")).scalar())
    grid = span.select("stationid", F.explode(F.sequence("lo", F.date_add("last", 1))).alias("day"))
    return grid.join(counts, ["stationid", "day"], "left").withColumn(
        "departures", F.coalesce(F.col("departures"), F.lit(0)).cast("double"))


def daily_weather(classified: DataFrame, stations: DataFrame, locks: DataFrame) -> DataFrame:
    """Hours of unpleasant and pleasant weather per station and day, from the station zipcode's reports."""
    st = (locks.where(F.col("stationid").isNotNull()).select("stationid").distinct()
          .join(stations.select("stationid", "zipcode").dropDuplicates(["stationid"]), "stationid"))
    per_zip = classified.groupBy("zipcode", F.col("report_date").alias("day")).agg(
        F.count_if(F.col("weather_sk") == 1).alias("bad_hours"), F.count_if(F.col("weather_sk") == 2).alias("good_hours"))
    return st.join(per_zip, "zipcode").select("stationid", "day", "bad_hours", "good_hours")


def station_demand_forecast(departures: DataFrame, weather: DataFrame) -> DataFrame:
    """Forecast each station's departures on the day after its last observed day.

    Features per station and day: departures one and seven days before, the
    mean of the previous seven days, the weekday, and the hours of bad and good
    weather of the day before (the day itself has no reports yet). A linear regression is trained on all past station-days
    with a full week of history; the forecast rows are the final grid day of
    each station, whose departures are not yet known.
    """
    w = Window.partitionBy("stationid").orderBy("day")
    df = (departures.join(weather, ["stationid", "day"], "left")
          .select("stationid", "day", "departures",
                  F.lag("departures", 1).over(w).alias("lag1"), F.lag("departures", 7).over(w).alias("lag7"),
                  F.avg("departures").over(w.rowsBetween(-7, -1)).alias("mean7"),
                  F.coalesce(F.lag("bad_hours").over(w), F.lit(0)).cast("double").alias("bad_hours"),
                  F.coalesce(F.lag("good_hours").over(w), F.lit(0)).cast("double").alias("good_hours"),
                  day_of_week_monday0(F.col("day")).alias("weekday"),
                  F.row_number().over(w.orderBy(F.desc("day"))).alias("_from_end")))
    df = df.where(F.col("lag7").isNotNull())
    enc = OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_v"], dropLast=False)
    vec = VectorAssembler(inputCols=["lag1", "lag7", "mean7", "bad_hours", "good_hours", "weekday_v"],
                          outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="departures", regParam=0.1, solver="l-bfgs", maxIter=MOST_STEPS)
    history = df.where(F.col("_from_end") > 1)
    target = df.where(F.col("_from_end") == 1)
    model = _fitted(Pipeline(stages=[enc, vec, lr]), history)
    return (model.transform(target)
            .select("stationid", F.col("day").alias("forecast_date"),
                    F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_departures"),
                    F.col("lag1").alias("departures_day_before"), F.col("mean7").alias("mean_last_7_days")))
