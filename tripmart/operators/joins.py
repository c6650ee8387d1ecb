"""Lookup joins: which side is broadcast, and who decides.

Tables with a bound that does not grow with the data are broadcast by hint:
the four weather types, the bike types, and the calendar (one row per day of
the ride span). Stored lookups that every ride or fact needs (locks, weather
reports) are counted first and broadcast below a fixed size: left to itself,
Spark shuffles all rides for each of them as soon as its estimate, or a join
inside the lookup, hides how small it is. Every other lookup (stations,
clients) is left to Spark: the planner compares its size estimate with
``spark.sql.autoBroadcastJoinThreshold`` and broadcasts only below it, and
AQE re-checks the actual size at runtime, turning a shuffle join into a
broadcast when the side is small and splitting skewed partitions (the central
lock, a heavy rider) when it is not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.sources.storage import stored

#: Size of the largest counted lookup that is sent whole to every executor, in bytes of Spark's rows.
BROADCAST_BYTES = 128_000_000


def lookup(df: DataFrame, known_small: bool = False) -> DataFrame:
    """The lookup side of a join: broadcast when its size has a fixed bound, else as is."""
    return F.broadcast(df) if known_small else df


def counted_lookup(df: DataFrame, rows: int) -> DataFrame:
    """The lookup side, of about ``rows`` short rows, of a join with a table that is much longer.

    Up to ``BROADCAST_BYTES`` the long table stays where it is. Beyond, both
    sides are shuffled, but only the lookup is held in memory: the long table
    is not sorted, so a key with very many rows spills nothing.
    """
    return F.broadcast(df) if _fits(df.dtypes, rows) else df.hint("shuffle_hash")


def join_counted(table: DataFrame, df: DataFrame, rows: int, on: str | Column, shared: list[str],
                 how: str = "inner") -> DataFrame:
    """``table`` joined (inner or left) with ``df``, a counted lookup in which many rows share the values of ``shared``.

    Locks share their station's zipcode and position. If ``df`` is too large to
    broadcast, a number takes the place of those columns, and a second lookup
    has them by number: so ``table`` stays where it is for longer.
    """
    number = "_shared_values"
    numbered = [c for c in df.dtypes if c[0] not in shared] + [(number, "bigint")]
    if _fits(df.dtypes, rows) or not _fits(numbered, rows):
        return table.join(counted_lookup(df, rows), on, how)
    # Stored, so that both joins see the same numbers.
    values = stored(df.select(*shared).distinct().withColumn(number, F.monotonically_increasing_id()))
    values = counted_lookup(values, values.count())
    same = reduce(Column.__and__, [df[c].eqNullSafe(values[c]) for c in shared])
    return (table.join(F.broadcast(df.join(values, same).drop(*shared)), on, how)
            .join(values, number, "left").drop(number))


def _fits(columns: list[tuple[str, str]], rows: int) -> bool:
    return rows * (8 + sum(24 if kind == "string" else 8 for _, kind in columns)) <= BROADCAST_BYTES
