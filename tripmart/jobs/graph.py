"""Graph jobs: merge the ride graph into stored vertex and edge tables, and query it."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from tripmart.jobs.context import folder_for, fresh_folder, sources
from tripmart.plans import graph as G
from tripmart.sources.files import read_csv, write_csv
from tripmart.sources.schemas import SOURCE_SCHEMAS
from tripmart.sources.storage import SnapshotStore

# Query arguments: start station and time-of-day window (seconds since midnight), and the time idle periods are measured to.
DESTINATION_STATION = "1"
WINDOW_FROM, WINDOW_TO = 8 * 3600, 9 * 3600
IDLE_AS_OF = "2023-11-15 12:00:00"

_LOCK = threading.Lock()
_BUILT: set[str] = set()


EDGE_SCHEMA = "src string, dst string, rel string"

# Columns of the CSV exports a graph can be built from.
GRAPH_EXPORTS = {
    "stations": ["stationid", "type", "street", "number", "zipcode", "district", "gpscoord", "additionalinfo"],
    "lock_slots": ["lockid", "stationid", "stationlocknr"],
    "vehicles": ["vehicleid", "serialnumber", "vehicletype", "city", "lastmaintenanceon"],
    "riders": ["userid", "email", "street", "number", "zipcode", "city", "country_code"],
    "bike_rides": ["rideid", "starttime", "endtime", "startlockid", "endlockid", "vehicleid", "userid"],
}


class GraphStore:
    """Vertex tables per label and the edge table, append-only under one folder.

    A merge appends only vertices whose id is not stored yet (so existing
    vertices keep the properties they were created with) and edges not
    stored yet; a rerun appends empty parts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = SnapshotStore(spark, root)

    def vertices(self, label: str) -> DataFrame:
        return self.store.read_all(f"vertex_{label.lower()}")

    def edges(self) -> DataFrame:
        """All edges; a filter on ``rel`` reads only the files of that kind."""
        return self.store.read_all("edges", EDGE_SCHEMA).select("rel", "src", "dst")

    def merge(self, spark: SparkSession, source_dir: str) -> None:
        """Merge the operational tables into the stored graph."""
        src = sources(spark, source_dir)
        self.merge_tables(src.stations, src.locks, src.vehicles, src.riders, src.subscriptions, src.rides)

    def merge_tables(self, stations: DataFrame, locks: DataFrame, vehicles: DataFrame, riders: DataFrame,
                     subscriptions: DataFrame | None, rides: DataFrame) -> None:
        """Merge tables into the stored graph; fails when a User id is not unique afterwards.

        Without ``subscriptions``, rides have their rider's ``userid`` themselves.
        """
        ride_count = rides.count()
        rows = G.graph_vertex_rows(stations, locks, vehicles, riders, rides, ride_count)
        for label, new in rows.items():
            table = f"vertex_{label.lower()}"
            existing = self.store.read_all(table)
            self.store.append(table, G.new_vertices(new, existing))
        users = self.vertices("User")
        repeated = users.groupBy("id").count().where(F.col("count") > 1).limit(1).count()
        if repeated:
            raise ValueError("User vertex ids are not unique")
        edges = G.graph_edge_rows(stations, locks, vehicles, riders, subscriptions, rides, ride_count)
        if self.store.exists("edges"):
            edges = edges.join(self.edges(), ["rel", "src", "dst"], "left_anti")
        self.store.append("edges", edges, ["rel"])


def graph(spark: SparkSession, source_dir: str) -> GraphStore:
    """The stored ride graph of ``source_dir``, merged on first use in this application."""
    root = folder_for(spark, "graph", source_dir)
    gs = GraphStore(spark, root)
    with _LOCK:
        if root not in _BUILT:
            gs.merge(spark, source_dir)
            _BUILT.add(root)
    return gs


def export_graph_csv(spark: SparkSession, source_dir: str, folder: str) -> None:
    """Write what the graph needs as five CSV exports under ``folder``; rides get their rider's ``userid``."""
    src = sources(spark, source_dir)
    riders_of = src.subscriptions.select("subscriptionid", "userid")
    exports = {"stations": src.stations, "lock_slots": src.locks, "vehicles": src.vehicles, "riders": src.riders,
               "bike_rides": src.rides.join(riders_of, "subscriptionid", "left")}
    for name, columns in GRAPH_EXPORTS.items():
        write_csv(exports[name].select(*columns), f"{folder}/{name}")


def graph_from_csv(spark: SparkSession, folder: str, root: str) -> GraphStore:
    """The graph stored under ``root`` after merging the five CSV exports of ``folder`` into it."""
    kinds = {f.name: f for schema in SOURCE_SCHEMAS.values() for f in schema}
    read = {name: read_csv(spark, f"{folder}/{name}", StructType([kinds[c] for c in columns]))
            for name, columns in GRAPH_EXPORTS.items()}
    gs = GraphStore(spark, root)
    gs.merge_tables(read["stations"], read["lock_slots"], read["vehicles"], read["riders"], None, read["bike_rides"])
    return gs


def import_graph_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the graph from CSV exports alone and list every property its vertices hold."""
    root = fresh_folder(spark, folder_for(spark, "graph_csv", source_dir), "import")
    export_graph_csv(spark, source_dir, f"{root}/csv")
    gs = graph_from_csv(spark, f"{root}/csv", f"{root}/graph")
    return G.vertex_properties({label: gs.vertices(label) for label in G.LABELS})


def build_ride_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct edge of the merged ride graph."""
    return graph(spark, source_dir).edges().select("rel", "src", "dst")


def graph_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vertex with its label and one identifying property."""
    gs = graph(spark, source_dir)
    return G.vertex_listing({label: gs.vertices(label) for label in G.LABELS})


def top_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vehicles used by most rides."""
    return G.top_vehicles(graph(spark, source_dir).edges())


def destination_districts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Destination districts of rides from station 1 between 08:00 and 09:00."""
    gs = graph(spark, source_dir)
    return G.destination_districts(gs.edges(), gs.vertices("Ride"), DESTINATION_STATION, WINDOW_FROM, WINDOW_TO)


def district_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest directed pairs of different districts."""
    return G.district_flows(graph(spark, source_dir).edges())


def idle_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vehicles standing longest at a station since their last arrival."""
    gs = graph(spark, source_dir)
    return G.idle_vehicles(gs.edges(), gs.vertices("Ride"), IDLE_AS_OF)
