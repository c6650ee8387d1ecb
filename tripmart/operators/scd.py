"""Type-2 slowly changing dimension: applying a feed of attribute changes.

The dimension after a set of changes is a pure function of the base rows and
the *set* of changes, so applying is done as: deduplicate the changes, order
them per entity, keep only those that alter the tracked attributes compared
with the state just before them, and turn each effective change into a closed
and a new version. Because the result depends only on the set of changes,
replaying a feed, receiving a change twice or receiving an older change after
a newer one all give the same dimension.

Everything is a join or a window over (entity, day) partitions stitched at day
boundaries; no change is applied row by row and no entity is sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.sequences import next_in_sequence, position_in_sequence, previous_in_sequence
from tripmart.sources.storage import stored


def _null_safe_differs(cols_a: list[Column], cols_b: list[Column]) -> Column:
    return reduce(lambda acc, c: acc | c, [~a.eqNullSafe(b) for a, b in zip(cols_a, cols_b)])


def apply_scd2_changes(base: DataFrame, changes: DataFrame, key: str, tracked: list[str], changed_at: str,
                       open_end, start_col: str = "scd_start", end_col: str = "scd_end",
                       version_col: str = "scd_version", active_col: str = "scd_active",
                       tie_break: list[str] | None = None, surrogate_key: str | None = None) -> DataFrame:
    """Apply ``changes`` (key, tracked..., changed_at) to the dimension ``base``.

    For every entity with active rows, the changes are taken in
    ``changed_at`` order; a change whose tracked values equal (null-safely)
    the current ones does nothing. An effective change on date d closes every
    active row (end = d, inactive) and adds, for each closed row, a copy with
    the new tracked values, version + 1, start d and the open end. Changes of
    entities without active rows are ignored. Returns all dimension rows;
    added rows have a NULL ``surrogate_key`` for the caller to number.
    """
    tie_break = tie_break or tracked
    active = base.where(F.col(active_col))
    # The state every entity starts from: the tracked values of its active rows.
    current = (active.groupBy(key)
               .agg(F.max_by(F.struct(*tracked), F.col(version_col)).alias("_s"))
               .select(key, *[F.col(f"_s.{c}").alias(c) for c in tracked],
                       F.lit(None).cast("timestamp_ntz").alias(changed_at)))
    feed = (changes.select(key, *tracked, changed_at).distinct()
            .join(current.select(key), key, "left_semi"))
    # Changes are ordered per entity by time (the starting state first) in per-day partitions, stitched
    # across days, so an entity with very many changes is not sorted in one task.
    order = [F.col(changed_at).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_break]]
    day = F.coalesce(F.to_date(changed_at), F.lit("0001-01-01").cast("date"))
    with_prev = previous_in_sequence(current.unionByName(feed), key, order, day, tracked)
    changed = _null_safe_differs([F.col(c) for c in tracked], [F.col(f"previous_{c}") for c in tracked])
    # Effective changes are at most the feed's size. They are written to the session's
    # shared folder: the three sequence passes below then start from stored rows, and the plan does
    # not grow with every pass that reads its input twice.
    effective = stored(with_prev.where(F.col(changed_at).isNotNull() & changed)
                       .drop(*[f"previous_{c}" for c in tracked]))
    numbered = position_in_sequence(effective, key, order, F.to_date(changed_at))
    numbered = next_in_sequence(numbered, key, order, F.to_date(changed_at), [changed_at])
    steps = stored(numbered.select(
        key, *[F.col(c).alias(f"_new_{c}") for c in tracked],
        F.to_date(changed_at).alias("_from"), F.to_date(f"next_{changed_at}").alias("_until"),
        F.col("position").alias("_step"), F.col("length").alias("_steps")))
    first_change = steps.where(F.col("_step") == 1).select(key, F.col("_from").alias("_first"))

    touched = active.join(first_change, key)
    closed = touched.withColumn(end_col, F.col("_first")).withColumn(active_col, F.lit(False)).drop("_first")
    # Each active row is copied once per effective change: bounded by the number of rows per entity.
    added = (active.join(steps, key)
             .withColumn(version_col, F.col(version_col) + F.col("_step"))
             .withColumn(start_col, F.col("_from"))
             .withColumn(end_col, F.coalesce(F.col("_until"), F.lit(open_end)))
             .withColumn(active_col, F.col("_step") == F.col("_steps")))
    for c in tracked:
        added = added.withColumn(c, F.col(f"_new_{c}"))
    if surrogate_key:
        added = added.withColumn(surrogate_key, F.lit(None).cast("bigint"))
    added = added.select(*base.columns)
    untouched = base.join(first_change.select(key), key, "left_anti")
    inactive_touched = base.where(~F.col(active_col)).join(first_change.select(key), key, "left_semi")
    return (untouched.unionByName(inactive_touched).unionByName(closed.select(*base.columns))
            .unionByName(added))
