"""Per-session warehouse state shared by the jobs.

The warehouse for a source folder is loaded on first use: the four dimensions,
the first fact load, then the address-change feed. When files of the source
tables have changed since, the next job loads what is new. Jobs read the
written tables, so a query never recomputes the load and its lineage starts at
the stored files.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import SparkSession

from tripmart.plans.warehouse import Warehouse
from tripmart.session import lasting_root, storage_root
from tripmart.sources.storage import files_state, list_children
from tripmart.sources.tables import Sources, table_path

#: Tables that a later application continues instead of building them anew.
CONTINUED = {"warehouse", "graph", "stream_fact_rides", "stream_departures", "stream_weather", "stream_address_changes",
             "stream_ride_weather", "rider_days"}

#: Tables that the warehouse is loaded from.
WAREHOUSE_SOURCES = ["bike_rides", "lock_slots", "stations", "subscriptions", "riders", "weather_files", "address_changes"]

_LOCK = threading.Lock()
_LOADED: dict[tuple[str, str], tuple[Warehouse, str]] = {}
_INGESTED: dict[str, Warehouse] = {}


def folder_for(spark: SparkSession, kind: str, source_dir: str) -> str:
    """The folder of one kind of tables; those that later applications continue lie in lasting storage, if set."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    root = lasting_root(spark) if kind in CONTINUED else storage_root(spark)
    return f"{root}/{kind}/{tag}"


def fresh_folder(spark: SparkSession, root: str, name: str) -> str:
    """A folder ``<root>/<name>-<n>`` that does not exist yet."""
    taken = [int(c.rsplit("-", 1)[1]) for c in list_children(spark, root)
             if c.startswith(f"{name}-") and c.rsplit("-", 1)[1].isdigit()]
    return f"{root}/{name}-{max(taken, default=0) + 1:04d}"


def sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def ingested(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of ``source_dir`` with at least its weather files ingested (once per application)."""
    root = folder_for(spark, "warehouse", source_dir)
    with _LOCK:
        wh, _ = _LOADED.get((root, source_dir), (None, ""))
        if wh is None:
            wh = _INGESTED.get(root)
        if wh is None:
            wh = Warehouse(spark, root)
            wh.load_weather(sources(spark, source_dir).weather_files)
            _INGESTED[root] = wh
    return wh


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The loaded warehouse of ``source_dir``, brought up to date if its files have changed since the last call."""
    root = folder_for(spark, "warehouse", source_dir)
    key = (root, source_dir)
    state = files_state(spark, [table_path(source_dir, name) for name in WAREHOUSE_SOURCES])
    with _LOCK:
        wh, loaded = _LOADED.get(key, (None, ""))
        if wh is None or loaded != state:
            wh = wh or _INGESTED.get(root) or Warehouse(spark, root)
            wh.load(sources(spark, source_dir))
            _LOADED[key] = wh, state
    return wh
