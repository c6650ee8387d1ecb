"""Rides as a property graph: vertex tables per label and one edge table.

Ids are text, qualified by label: ``District`` (district name), ``Station``,
``Lock``, ``Vehicle``, ``User`` and ``Ride``. Edges are rows
(rel, src, dst): ``STATION_IN_DISTRICT``, ``LOCK_IN_STATION``, ``STARTS_AT``,
``ENDS_AT``, ``USES`` and ``INITIATED_BY``.

Merging follows "create if absent": a vertex already stored keeps its
properties; among new rows with the same id one is chosen deterministically
(the smallest property tuple) by a partially aggregated ``groupBy``, so a key
repeated many times costs one row per map task. Rides, the one large table,
are dealt by their id over tasks of bounded size instead. Fixed-length path patterns
are chains of equi-joins on the edge table; lock, station and district edges
are small lookups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import lookup
from tripmart.operators.keys import dealt_by_key

LABELS = ["District", "Station", "Lock", "Vehicle", "User", "Ride"]
PROPERTY_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _text(col: str) -> Column:
    return F.col(col).cast("string")


def pick_one_per_id(rows: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per id: the smallest tuple of the other columns."""
    props = [c for c in rows.columns if c != id_col]
    if not props:
        return rows.select(id_col).distinct()
    return (rows.groupBy(id_col).agg(F.min(F.struct(*props)).alias("_p"))
            .select(id_col, *[F.col(f"_p.{c}").alias(c) for c in props]))


def new_vertices(new_rows: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Vertices of ``new_rows`` to add to ``existing``: one per id not stored yet (existing ids keep theirs)."""
    new_rows = pick_one_per_id(new_rows.where(F.col("id").isNotNull()))
    if existing is None:
        return new_rows
    return new_rows.join(existing.select("id"), "id", "left_anti")



def _edges(df: DataFrame, rel: str, src: Column, dst: Column) -> DataFrame:
    return df.select(F.lit(rel).alias("rel"), src.alias("src"), dst.alias("dst"))


def graph_vertex_rows(stations: DataFrame, locks: DataFrame, vehicles: DataFrame, riders: DataFrame,
                      rides: DataFrame, ride_count: int) -> dict[str, DataFrame]:
    """New vertex rows per label (before merging). ``ride_count`` is the number of ``rides``."""
    station_ids = stations.select(_text("stationid").alias("id"))
    bare = (locks.where(F.col("stationid").isNotNull()).select(_text("stationid").alias("id")).distinct()
            .join(station_ids, "id", "left_anti"))
    none = F.lit(None).cast("string")
    station_rows = stations.select(_text("stationid").alias("id"), "zipcode", "type", "street", "number",
                                   F.col("gpscoord").alias("gpsCoord"), F.col("additionalinfo").alias("additionalInfo"))
    bare_rows = bare.select("id", *[none.alias(c) for c in station_rows.columns[1:]])
    return {
        "District": (stations.where(F.col("district").isNotNull() & (F.col("district") != ""))
                     .select(F.col("district").alias("id"))),
        "Station": station_rows.unionByName(bare_rows),
        "Lock": locks.where(F.col("stationid").isNotNull()).select(
            _text("lockid").alias("id"), _text("stationlocknr").alias("stationLockNr")),
        "Vehicle": vehicles.select(_text("vehicleid").alias("id"), F.col("serialnumber").alias("serialNumber"),
                                   F.col("vehicletype").alias("type"), "city",
                                   F.col("lastmaintenanceon").alias("lastMaintenance")),
        "User": riders.select(_text("userid").alias("id"), "email", "street", "number", "zipcode", "city",
                              F.col("country_code").alias("countryCode")),
        "Ride": dealt_by_key(rides.select(_text("rideid").alias("id"), F.col("starttime").alias("startTime"),
                                          F.col("endtime").alias("endTime")), "id", ride_count),
    }


def graph_edge_rows(stations: DataFrame, locks: DataFrame, vehicles: DataFrame, riders: DataFrame,
                    subscriptions: DataFrame | None, rides: DataFrame, ride_count: int) -> DataFrame:
    """All edges, distinct. Ride edges exist only where their target vertex exists.

    ``ride_count`` is the number of ``rides``. Without ``subscriptions``, rides have their rider's ``userid`` themselves.
    """
    in_district = _edges(stations.where(F.col("district").isNotNull() & (F.col("district") != "")),
                         "STATION_IN_DISTRICT", _text("stationid"), F.col("district"))
    located = locks.where(F.col("stationid").isNotNull())
    in_station = _edges(located, "LOCK_IN_STATION", _text("lockid"), _text("stationid"))
    riders = riders.select("userid").distinct()
    if subscriptions is None:
        by, owners = "userid", riders.select(F.col("userid").alias("_by"), F.col("userid").alias("_user"))
    else:
        by = "subscriptionid"
        owners = (subscriptions.join(riders, "userid", "left_semi")
                  .select(F.col("subscriptionid").alias("_by"), F.col("userid").alias("_user")).distinct())
    known = lambda rows, key, name: lookup(rows.select(F.col(key).alias(name)).distinct())
    found = (rides.select(_text("rideid").alias("src"), "startlockid", "endlockid", "vehicleid", by)
             .join(known(located, "lockid", "_start"), F.col("startlockid") == F.col("_start"), "left")
             .join(known(located, "lockid", "_end"), F.col("endlockid") == F.col("_end"), "left")
             .join(known(vehicles, "vehicleid", "_vehicle"), F.col("vehicleid") == F.col("_vehicle"), "left")
             .join(lookup(owners), F.col(by) == F.col("_by"), "left"))
    targets = {"STARTS_AT": "_start", "ENDS_AT": "_end", "USES": "_vehicle", "INITIATED_BY": "_user"}
    # Rides are shuffled once, by their id; telling their edges apart then needs no shuffle of its own.
    of_rides = (dealt_by_key(found.select("src", *targets.values()), "src", ride_count)
                .select("src", F.inline(F.array(*[F.struct(F.lit(rel).alias("rel"), _text(c).alias("dst"))
                                                  for rel, c in targets.items()])))
                .where("dst is not null").select("rel", "src", "dst").distinct())
    return in_district.unionByName(in_station).distinct().unionByName(of_rides)


def vertex_listing(vertices: dict[str, DataFrame]) -> DataFrame:
    """Every vertex as (label, id, property) with one identifying property per label."""
    prop = {"District": F.lit(None).cast("string"), "Station": F.col("zipcode"), "Lock": F.col("stationLockNr"),
            "Vehicle": F.col("serialNumber"), "User": F.col("email"),
            "Ride": F.date_format("startTime", "yyyy-MM-dd HH:mm:ss")}
    out = None
    for label in LABELS:
        part = vertices[label].select(F.lit(label).alias("label"), "id", prop[label].alias("property"))
        out = part if out is None else out.unionByName(part)
    return out


def vertex_properties(vertices: dict[str, DataFrame]) -> DataFrame:
    """``label, id, property, value``: every stored non-NULL property as text, times with six decimals."""
    parts = []
    for label in LABELS:
        rows = vertices[label]
        value = {c: F.date_format(c, PROPERTY_TIME) if t == "timestamp_ntz" else _text(c) for c, t in rows.dtypes}
        names = [c for c in rows.columns if c != "id"]
        if names:
            listed = F.inline(F.array(*[F.struct(F.lit(c).alias("property"), value[c].alias("value")) for c in names]))
            parts.append(rows.select(F.lit(label).alias("label"), "id", listed).where("value is not null"))
    return reduce(DataFrame.unionByName, parts)


def _rel(edges: DataFrame, rel: str, src: str, dst: str) -> DataFrame:
    return edges.where(F.col("rel") == rel).select(F.col("src").alias(src), F.col("dst").alias(dst))


def top_vehicles(edges: DataFrame, k: int = 5) -> DataFrame:
    uses = _rel(edges, "USES", "ride", "vehicle")
    return (uses.groupBy("vehicle").agg(F.count(F.lit(1)).alias("rides"))
            .select(F.col("vehicle").cast("bigint").alias("vehicleid"), "rides")
            .orderBy(F.desc("rides"), "vehicleid").limit(k))


def _lock_station_district(edges: DataFrame, prefix: str) -> DataFrame:
    """Small lookup lock -> station -> district (district NULL when the station has none)."""
    ls = _rel(edges, "LOCK_IN_STATION", f"{prefix}_lock", f"{prefix}_station")
    sd = _rel(edges, "STATION_IN_DISTRICT", f"{prefix}_station", f"{prefix}_district")
    return lookup(ls.join(lookup(sd), f"{prefix}_station", "left"))


def destination_districts(edges: DataFrame, rides: DataFrame, station: str, from_seconds: int,
                          to_seconds: int) -> DataFrame:
    """Rides from ``station`` whose start time of day lies in [from, to): rides per destination district.

    A ride ending at its own start lock is not counted (the pattern would use
    that lock's station edge twice); another lock of the same station is.
    """
    tod = F.hour("startTime") * 3600 + F.minute("startTime") * 60 + F.second("startTime")
    window_rides = rides.where((tod >= from_seconds) & (tod < to_seconds)).select(F.col("id").alias("ride"))
    starts = _rel(edges, "STARTS_AT", "ride", "start_lock")
    ends = _rel(edges, "ENDS_AT", "ride", "end_lock")
    here = _lock_station_district(edges, "start").where(F.col("start_station") == station).select("start_lock")
    there = _lock_station_district(edges, "end").where(F.col("end_district").isNotNull())
    paths = (starts.join(F.broadcast(here), "start_lock").join(window_rides, "ride").join(ends, "ride")
             .where(F.col("start_lock") != F.col("end_lock")).join(there, "end_lock"))
    return (paths.groupBy(F.col("end_district").alias("district")).agg(F.count(F.lit(1)).alias("rides"))
            .orderBy(F.desc("rides"), "district"))


def district_flows(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest directed pairs of different districts by rides."""
    starts = _rel(edges, "STARTS_AT", "ride", "start_lock").join(_lock_station_district(edges, "start"), "start_lock")
    ends = _rel(edges, "ENDS_AT", "ride", "end_lock").join(_lock_station_district(edges, "end"), "end_lock")
    pairs = (starts.join(ends, "ride")
             .where(F.col("start_district").isNotNull() & F.col("end_district").isNotNull()
                    & (F.col("start_district") != F.col("end_district"))))
    return (pairs.groupBy("start_district", "end_district").agg(F.count(F.lit(1)).alias("rides"))
            .orderBy(F.desc("rides"), "start_district", "end_district").limit(k))


def idle_vehicles(edges: DataFrame, rides: DataFrame, as_of: str, k: int = 10, total: bool = False) -> DataFrame:
    """Vehicles standing longest at a station since their last arrival, with no later departure.

    The "no later departure" test compares each (vehicle, station) last
    arrival with the vehicle's latest start, a grouped maximum, instead of
    comparing pairs of rides. Idle time to ``as_of``: whole calendar months are
    removed first; from the remaining seconds s, days = s div 86400, hours =
    (s mod 86400) div 3600 and minutes = (s mod 86400) div 60.
    ``total=True`` ranks by the true idle time instead.
    """
    uses = _rel(edges, "USES", "ride", "vehicle")
    times = rides.select(F.col("id").alias("ride"), "startTime", "endTime")
    ends = _rel(edges, "ENDS_AT", "ride", "lock")
    lock_station = lookup(_rel(edges, "LOCK_IN_STATION", "lock", "station"))
    vehicle_rides = uses.join(times, "ride")
    arrivals = (vehicle_rides.join(ends, "ride").join(lock_station, "lock")
                .groupBy("vehicle", "station").agg(F.max("endTime").alias("last_arrival")))
    last_start = vehicle_rides.groupBy("vehicle").agg(F.max("startTime").alias("last_start"))
    idle = (arrivals.where(F.col("last_arrival").isNotNull()).join(last_start, "vehicle", "left")
            .where(F.col("last_start").isNull() | (F.col("last_start") <= F.col("last_arrival"))))
    now = F.lit(as_of).cast("timestamp_ntz")
    months = F.timestamp_diff("MONTH", F.col("last_arrival"), now)
    rest = F.timestamp_diff("SECOND", F.timestamp_add("MONTH", months, F.col("last_arrival")), now)
    out = idle.select(F.col("vehicle").cast("bigint").alias("vehicleid"), F.col("station").cast("bigint").alias("stationid"),
                      "last_arrival", rest.alias("_s"),
                      F.timestamp_diff("SECOND", F.col("last_arrival"), now).alias("_total"))
    out = out.select("vehicleid", "stationid", "last_arrival",
                     F.floor(F.col("_s") / 86400).cast("bigint").alias("days_idle"),
                     F.floor(F.pmod(F.col("_s"), F.lit(86400)) / 3600).cast("bigint").alias("hours_idle"),
                     F.floor(F.pmod(F.col("_s"), F.lit(86400)) / 60).cast("bigint").alias("minutes_idle"), "_total")
    order = ([F.desc("_total")] if total else []) + [F.desc("days_idle"), F.desc("hours_idle"), F.desc("minutes_idle"),
                                                      "vehicleid", "stationid"]
    return out.orderBy(*order).limit(k).drop("_total")
