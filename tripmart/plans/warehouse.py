"""Loading the star schema: four dimensions and the incremental ride fact.

The warehouse lives in a folder on shared storage. Tables that only grow
(calendar, locks, facts, rejects, weather reports) are append-only: each load
writes one new part with the rows that were missing. The client dimension
changes rows (type-2 versions) and is written as whole snapshots. Every load
compares with what is already stored, so running it again on the same
sources adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.text import postal_address
from tripmart.operators.keys import assign_surrogate_keys, max_key
from tripmart.operators.scd import apply_scd2_changes
from tripmart.plans import dimensions as D
from tripmart.plans import facts as FX
from tripmart.plans.moves import ADDRESS, client_moves
from tripmart.sources.schemas import STAR_SCHEMAS
from tripmart.sources.storage import SnapshotStore, stored
from tripmart.sources.tables import Sources
from tripmart.sources.weather import assess_weather_files, quarantine_of, reports_of, weather_classify


@dataclass
class Star:
    """The five warehouse tables as DataFrames."""

    dim_date: DataFrame
    dim_weather: DataFrame
    dim_clients: DataFrame
    dim_locks: DataFrame
    fact: DataFrame


class Warehouse:
    """A star schema stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = SnapshotStore(spark, root)

    # ------------------------------------------------------------ readers

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def appended(self, name: str) -> DataFrame | None:
        return self.store.read_all(name)

    def dim_clients(self, initial: bool = False) -> DataFrame:
        """The client dimension; ``initial``: every client's first versions, before any address change."""
        return self.appended("initial_clients") if initial else self.store.read("dim_clients")

    def star(self, initial_clients: bool = False) -> Star:
        return Star(self.appended("dim_date"), self.table("dim_weather"), self.dim_clients(initial_clients),
                    self.appended("dim_locks"), self.appended("fact_rides"))

    def weather_reports(self) -> DataFrame:
        return self.appended("weather_reports")

    def facts_by_load(self) -> DataFrame:
        """Every fact with natural keys and ``load_no``, the load (1, 2, ...) that added it."""
        star = self.star()
        return reduce(DataFrame.unionByName, [
            FX.fact_with_natural_keys(self.store.read_version("fact_rides", part), star.dim_date, star.dim_clients,
                                      star.dim_locks).withColumn("load_no", F.lit(k))
            for k, part in enumerate(self.store.versions("fact_rides"), 1)])

    # ------------------------------------------------------------ loads

    def create_star_schema(self) -> None:
        """Write the five star-schema tables empty, with their declared types; what they held is dropped.

        Ingested weather reports stay: they are a copy of the source files.
        """
        for name in (*STAR_SCHEMAS, "initial_clients", "address_feed", "fact_rejects"):
            self.store.drop(name)
        for name, schema in STAR_SCHEMAS.items():
            self.store.write(name, self.spark.createDataFrame([], schema))

    def load_weather(self, files: DataFrame) -> None:
        """Ingest weather files not ingested or quarantined before."""
        seen_reports, seen_bad = self.appended("weather_reports"), self.appended("weather_quarantine")
        for seen in (seen_reports, seen_bad):
            if seen is not None:
                files = files.join(seen.select("path"), "path", "left_anti")
        # Parsed once: both outputs are written from the stored assessment.
        assessed = stored(assess_weather_files(files).drop("body"))
        self.store.append("weather_reports", reports_of(assessed))
        self.store.append("weather_quarantine", quarantine_of(assessed))

    def load_dim_weather(self) -> None:
        """Store the weather types that aren't there yet."""
        types = D.dim_weather(self.spark)
        if not self.store.exists("dim_weather"):
            self.store.write("dim_weather", types)
            return
        present = self.store.read("dim_weather")
        missing = types.join(present, "weather_sk", "left_anti")
        if missing.take(1):
            self.store.write("dim_weather", present.unionByName(missing))

    def load_dim_date(self, rides: DataFrame) -> None:
        existing = self.appended("dim_date")
        start = max_key(existing, "date_sk") if existing is not None else 0
        self.store.append("dim_date", D.dim_date_additions(rides, existing, start))

    def load_dim_locks(self, locks: DataFrame, stations: DataFrame) -> None:
        existing = self.appended("dim_locks")
        start = max_key(existing, "lock_sk") if existing is not None else 0
        cleansed = D.lock_cleanse(D.lock_extract(locks, stations))
        self.store.append("dim_locks", D.dim_locks_additions(cleansed, existing, start))

    def load_dim_clients(self, src: Sources, as_of=None) -> None:
        """Add version-1 rows for new (client, subscription type) pairs and write the next snapshot.

        With ``as_of`` (a date), a rerun also versions clients whose address or
        country code in the rider table differs (null-safely) from their
        active rows: those rows are closed on ``as_of`` and new versions added.
        Without it, existing rows are left as they are.
        """
        existing = self.store.read("dim_clients") if self.store.exists("dim_clients") else None
        start = max_key(existing, "client_sk") if existing is not None else 0
        candidates = D.initial_client_versions(D.client_extract(src.riders, src.subscriptions),
                                               D.client_first_ride(src.rides, src.subscriptions))
        additions = D.dim_clients_additions(candidates, existing, start)
        additions = self.store.append("initial_clients", additions)
        snapshot = additions if existing is None else existing.unionByName(additions)
        if existing is not None and as_of is not None:
            changes = (candidates.select("clientid", "address", "country_code",
                                         F.lit(as_of).cast("date").cast("timestamp_ntz").alias("changed_at"))
                       .dropDuplicates(["clientid", "address", "country_code"]))
            # Stored so the change application starts from stored rows, not from the whole plan above.
            snapshot = self._with_new_keys(apply_scd2_changes(
                stored(snapshot), changes, "clientid", ["address", "country_code"],
                "changed_at", D.SCD_OPEN_END, surrogate_key="client_sk"))
        self.store.write("dim_clients", snapshot)

    def _with_new_keys(self, applied: DataFrame) -> DataFrame:
        """Number the rows an SCD2 application added (NULL key) after the largest existing key.

        Versions that are stored already keep their keys, which facts may refer to.

        The applied rows are stored first: both halves below read them, and
        without the cut the plan would repeat the whole change application.
        """
        present = self.dim_clients()
        known = present.select(F.col("clientid").alias("_id"), F.col("subscription_type").alias("_type"),
                              F.col("scd_version").alias("_version"), F.col("client_sk").alias("_key"))
        same = ((F.col("clientid") == F.col("_id")) & F.col("subscription_type").eqNullSafe(F.col("_type"))
                & (F.col("scd_version") == F.col("_version")))
        applied = stored(applied.join(known, same, "left").withColumn("client_sk", F.coalesce("client_sk", "_key"))
                         .select(*applied.columns))
        kept = applied.where(F.col("client_sk").isNotNull())
        new = assign_surrogate_keys(applied.where(F.col("client_sk").isNull()).drop("client_sk"), "client_sk",
                                    D.client_order(), max(max_key(kept, "client_sk"), max_key(present, "client_sk"))).select(*kept.columns)
        return kept.unionByName(new)

    def load_dimensions(self, src: Sources) -> None:
        self.load_weather(src.weather_files)
        self.load_dim_weather()
        self.load_dim_date(src.rides)
        self.load_dim_locks(src.locks, src.stations)
        self.load_dim_clients(src)

    def assess(self, src: Sources, rides: DataFrame | None = None,
               ride_range: tuple[int, int] | None = None, initial_clients: bool = False,
               keep_reversed: bool = False) -> DataFrame:
        """Candidate rides (of ``rides``, default all source rides) not loaded yet, with keys, measures and reject reason.

        ``ride_range`` (lowest, highest ride id of ``rides``) limits the
        already-loaded test to facts in that id range, a filter the fact files'
        row-group statistics can skip on. ``initial_clients`` matches client
        versions as they were before any address change.
        """
        rides = src.rides if rides is None else rides
        loaded = self.appended("fact_rides")
        if loaded is not None and ride_range is not None:
            loaded = loaded.where(F.col("ride_sk").between(*ride_range))
        if loaded is not None:
            rides = rides.join(loaded.select(F.col("ride_sk").alias("rideid")), "rideid", "left_anti")
        dim_locks = self.appended("dim_locks")
        start_locks = FX.start_locks(src.locks, src.stations, dim_locks)
        extract = FX.ride_extract_with_client(rides, start_locks, dim_locks.count(), src.subscriptions,
                                              self.dim_clients(initial_clients))
        return FX.assess_candidates(extract, self.appended("dim_date"), self.table("dim_weather"),
                                    weather_classify(self.weather_reports()), dim_locks, keep_reversed)

    def load_facts(self, src: Sources, rides: DataFrame | None = None) -> None:
        """Append the facts of new valid rides; this run's rejected rides replace those of the last run.

        Rides that are loaded already are skipped, not rejected.

        Facts are range-partitioned on (date key, ride key) before writing, so
        files and row groups cover narrow date ranges and date filters skip the
        rest, while a day with a large share of rides still splits over tasks.
        """
        # Facts and rejects are split from stored rows, also after the loss of an executor.
        assessed = stored(self.assess(src, rides).select("rideid", *FX.FACT_COLUMNS[1:], "reason"))
        facts = FX.fact_rows(assessed)
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.store.append("fact_rides", facts.repartitionByRange(n, "date_sk", "ride_sk")
                          .sortWithinPartitions("date_sk", "ride_sk"))
        self.store.write("fact_rejects", FX.reject_rows(assessed))

    def apply_address_changes(self, changes: DataFrame, respelt_from: DataFrame | None = None) -> DataFrame:
        """Apply an address-change feed to the client dimension and write the next snapshot.

        Changes are stored, and the result depends only on the clients'
        initial versions and the set of all changes so far: replaying a feed
        adds nothing, and a late change takes its place in time. With
        ``respelt_from``, the riders with the addresses they had at first,
        changes that only spell the address in force differently open no
        version (see ``client_moves``).
        """
        base = self.dim_clients(initial=True)
        feed = changes.select("userid", *ADDRESS, "changed_at")
        earlier = self.appended("address_feed")
        self.store.append("address_feed", feed.distinct() if earlier is None else feed.subtract(earlier))
        known = self.appended("address_feed")
        if respelt_from is not None:
            known = client_moves(known, respelt_from).where("moved")
        known = known.select(F.col("userid").alias("clientid"),
                             postal_address(F.col("street"), F.col("number"), F.col("zipcode"),
                                            F.col("city")).alias("address"),
                             "country_code", "changed_at")
        applied = apply_scd2_changes(base, known, "clientid", ["address", "country_code"],
                                     "changed_at", D.SCD_OPEN_END, surrogate_key="client_sk")
        return self.store.write("dim_clients", self._with_new_keys(applied))

    def load(self, src: Sources, keep_respellings: bool = True) -> None:
        """One complete load: what is missing from the dimensions, the address changes and the new rides.

        The first load takes facts before address changes, so that they refer
        to the clients as first stored. Later loads, also those of another
        application on the same folder, match new rides with the changed ones.
        Without ``keep_respellings``, only real moves open a client version.
        """
        facts = self.appended("fact_rides")
        first = facts is None or facts.isEmpty()
        self.load_dimensions(src)
        if first:
            self.load_facts(src)
        self.apply_address_changes(src.address_changes, None if keep_respellings else src.riders)
        if not first:
            self.load_facts(src)


def clients_output(dim: DataFrame) -> DataFrame:
    return dim.select("clientid", "subscription_type", "scd_version", "address", "country_code", "scd_start",
                      "scd_end", "scd_active", "last_ride_date", "name")
