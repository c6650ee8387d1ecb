"""Real moves and mere respellings in a feed of address changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDRESS = ["street", "number", "zipcode", "city", "country_code"]
#: Edits of street and city together up to which an address counts as the same one, spelt differently.
MOST_EDITS = 2


def _plain(value: Column) -> Column:
    return F.lower(F.regexp_replace(F.coalesce(value, F.lit("")), r"(?U)\s", ""))


def client_moves(changes: DataFrame, riders: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """The distinct ``changes`` of known riders, with ``moved``: whether the address really is another one.

    A rider's changes are taken in order, each compared with the address in
    force, at first the one in ``riders``; only a move puts its address in
    force. Case, white space and NULL against empty don't matter. An address is
    another one if number, zipcode or country differ, or if street and city
    need more than ``most_edits`` edits. As each answer depends on the last, a
    rider's distinct changes are worked through in one row.
    """
    first = riders.select("userid", F.struct(*[_plain(F.col(c)).alias(c) for c in ADDRESS]).alias("first"))
    change = F.struct("changed_at", *ADDRESS)
    fed = changes.select("userid", change.alias("change")).distinct().groupBy("userid").agg(
        F.sort_array(F.collect_list("change")).alias("changes")).join(first, "userid")

    def step(state: Column, x: Column) -> Column:
        new = F.struct(*[_plain(x[c]).alias(c) for c in ADDRESS])
        old = state["address"]
        edits = F.levenshtein(old["street"], new["street"]) + F.levenshtein(old["city"], new["city"])
        moved = (edits > most_edits) | (old["number"] != new["number"]) | (old["zipcode"] != new["zipcode"]) | (
            old["country_code"] != new["country_code"])
        return F.struct(F.when(moved, new).otherwise(old).alias("address"),
                        F.concat(state["moves"], F.array(moved)).alias("moves"))

    begin = F.struct(F.col("first").alias("address"), F.array().cast("array<boolean>").alias("moves"))
    moves = F.aggregate("changes", begin, step, lambda state: state["moves"])
    pairs = F.arrays_zip(F.col("changes").alias("change"), moves.alias("moved"))
    return (fed.select("userid", F.inline(pairs)).toDF("userid", "change", "moved")
            .select("userid", "change.changed_at", *[f"change.{c}" for c in ADDRESS], "moved"))
