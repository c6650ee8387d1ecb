"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors within the wanted cosine lie within a distance epsilon of each
other, and so do their projections. Vectors are sorted by label and by their
grid cell (of width epsilon) on the leading principal axes, and the sequence
is cut into blocks. Two blocks whose bounding boxes on those axes are further
apart than epsilon are never compared; others are halved again and again, with
the same test, until small intervals are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.shared import table, written

#: Vectors in a block, and in an interval that is compared at once.
BLOCK = 4096
LEAF = 256
AXES = 6
CELL_AXES = 2


def _matrix(column: pa.Array) -> np.ndarray:
    """Array column of equally long vectors as a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, axes: int = AXES) -> np.ndarray:
    """The leading principal axes (columns) of all unit vectors in ``vectors`` (column ``v``, one length).

    Each task sums its vectors' products; the driver gets one matrix.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = _unit(_matrix(batch.column(0)))
                x = np.column_stack([np.ones(len(x)), x])
                total = total + x.T @ x
        if not np.isscalar(total):
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["i", "x"])

    sums = vectors.select("v").mapInArrow(products, "i bigint, x double").groupBy("i").agg(F.sum("x").alias("x"))
    sums = sums.toPandas().sort_values("i")["x"].to_numpy()
    if not len(sums):
        return np.zeros((0, axes))
    moments = sums.reshape(math.isqrt(len(sums)), -1) / sums[0]
    spread = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return np.linalg.eigh(spread)[1][:, ::-1][:, :axes]


def _grid(axes: np.ndarray, width: float):
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = np.floor(_unit(_matrix(batch.column("v"))) @ axes / width).astype(np.int32)
                rows = pa.FixedSizeListArray.from_arrays(pa.array(at.ravel()), at.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, rows], [*batch.schema.names, "cell"])

    return cells


def _pack(axes: np.ndarray):
    """Cut a sorted partition into blocks of one label, each with its bounding box."""
    def block(label, ids, copies, x) -> dict:
        at = _unit(x) @ axes
        return {"label": label, "block": int(ids[0]), "low": at.min(0).tolist(), "high": at.max(0).tolist(),
                "ids": ids.astype("<i8").tobytes(), "copies": copies.astype("<i8").tobytes(),
                "data": x.astype("<f8").tobytes()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label, held, n = None, [], 0

        def close() -> Iterator[pa.RecordBatch]:
            if held:
                ids, copies, x = (np.concatenate(c) for c in zip(*held))
                yield pa.RecordBatch.from_pylist([block(label, ids, copies, x)], schema=schema)

        schema = pa.schema({"label": pa.int64(), "block": pa.int64(), "low": pa.list_(pa.float64()),
                            "high": pa.list_(pa.float64()), "ids": pa.binary(), "copies": pa.binary(),
                            "data": pa.binary()})
        for batch in batches:
            labels = batch.column("label").to_numpy()
            columns = batch.column("id").to_numpy(), batch.column("copies").to_numpy(), _matrix(batch.column("v"))
            at = 0
            while at < len(labels):
                if labels[at] != label or n == BLOCK:
                    yield from close()
                    label, held, n = labels[at], [], 0
                end = min(int(np.searchsorted(labels, label, "right")), at + BLOCK - n)
                held.append(tuple(c[at:end] for c in columns))
                n, at = n + end - at, end
        yield from close()

    return run


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that links (a, b) reach from each of n nodes."""
    root = np.arange(n)
    while True:
        low, new = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _compare(axes: np.ndarray, width: float, least: float):
    """Link counts of the vectors in each pair of blocks, and links that connect what the pair connects."""
    def apart(p: np.ndarray, q: np.ndarray) -> bool:
        gap = np.maximum(0, np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0)))
        return float(gap @ gap) > width * width

    def pair(ids: list, copies: list, x: list, same: bool) -> tuple:
        at = [_unit(v) @ axes for v in x]
        norm = [np.linalg.norm(v, axis=1) for v in x]
        n = [np.zeros(len(i), np.int64) for i in ids]
        found = []
        todo = [(0, len(x[0]), 0, len(x[1]))]
        while todo:
            a, b, c, d = todo.pop()
            if same and c < a or apart(at[0][a:b], at[1][c:d]):
                continue
            if max(b - a, d - c) > LEAF:
                halves = lambda lo, hi: [(lo, hi)] if hi - lo <= LEAF else [(lo, (lo + hi) // 2), ((lo + hi) // 2, hi)]
                todo += [(*p, *q) for p in halves(a, b) for q in halves(c, d)]
                continue
            i, j = np.nonzero(x[0][a:b] @ x[1][c:d].T / np.outer(norm[0][a:b], norm[1][c:d]) >= least)
            i, j = i + a, j + c
            if same:
                i, j = i[i < j], j[i < j]
            np.add.at(n[0], i, copies[1][j])
            np.add.at(n[1], j, copies[0][i])
            found.append(np.stack([i, j + (0 if same else len(ids[0]))]))
        links = np.concatenate([np.zeros((2, 0), np.int64), *found], 1)
        every = ids[0] if same else np.concatenate(ids)
        total = n[0] + n[1] if same else np.concatenate(n)
        linked = np.flatnonzero(total)
        return every[linked], every[_roots(len(every), *links)[linked]], total[linked]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {k: batch.column(k)[row].as_py() for k in batch.schema.names}
                ids = [np.frombuffer(one[f"{s}_ids"], "<i8") for s in "ab"]
                copies = [np.frombuffer(one[f"{s}_copies"], "<i8") for s in "ab"]
                x = [np.frombuffer(one[f"{s}_data"], "<f8").reshape(len(i), -1) for s, i in zip("ab", ids)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in pair(ids, copies, x, one["a_block"] == one["b_block"])], ["a", "b", "n"])

    return run


def _near_blocks(blocks: DataFrame, width: float) -> DataFrame:
    """``a_block, b_block``: blocks of one label whose boxes are at most ``width`` apart, each pair once.

    Boxes meet in a grid cell of the first axes, one of them grown by a cell on each side.
    """
    def cells(side: str, grown: int) -> DataFrame:
        out = blocks.select("label", *[F.col(c).alias(f"{side}_{c}") for c in ("block", "low", "high")])
        for k in range(CELL_AXES):
            low, high = (F.floor(F.get(f"{side}_{c}", F.lit(k)) / width).cast("int") for c in ("low", "high"))
            out = out.withColumn(f"c{k}", F.explode(F.sequence(low - grown, high + grown)))
        return out

    gaps = F.zip_with(
        F.zip_with("a_low", "b_high", lambda x, y: x - y), F.zip_with("b_low", "a_high", lambda x, y: x - y),
        lambda x, y: F.pow(F.greatest(x, y, F.lit(0.0)), F.lit(2)))
    near = F.aggregate(gaps, F.lit(0.0), lambda s, x: s + x) <= width * width
    pairs = cells("a", 0).join(cells("b", 1), ["label", *[f"c{k}" for k in range(CELL_AXES)]])
    return pairs.where("a_block <= b_block").where(near).select("a_block", "b_block").distinct()


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least_cosine: float = 0.93) -> DataFrame:
    """``<id_col>, n_links, component_id``: links between vectors of one label with cosine ``least_cosine`` or more.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id that links reach. Vectors that are NULL, zero or hold NULL
    or non-finite numbers, and vectors under a NULL label, link with nothing;
    nor do vectors of different lengths. Equal vectors are compared once and
    counted. Ids must be unique among vectors that aren't NULL.
    """
    width = math.sqrt(2 - 2 * least_cosine) + 1e-6
    v, bad = F.col("v"), F.lit(float("inf"))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < bad, F.lit(False))) & F.exists(v, lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & v.isNotNull()).where(finite)
    distinct = written(usable.groupBy("label", "v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    results = []
    for (length,) in distinct.select(F.size("v")).distinct().collect():
        part = distinct.where(F.size("v") == length)
        axes = principal_axes(part)
        cells = part.mapInArrow(_grid(axes, width), "label bigint, v array<double>, id bigint, copies bigint, "
                                                    "cell array<int>")
        order = ["label", "cell", "id"]
        blocks = written(cells.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _pack(axes), "label bigint, block bigint, low array<double>, high array<double>, ids binary, "
                         "copies binary, data binary"))
        side = lambda s: blocks.select(*[F.col(c).alias(f"{s}_{c}") for c in ("block", "ids", "copies", "data")])
        pairs = _near_blocks(blocks, width).repartition("a_block", "b_block")
        results.append(pairs.join(side("a"), "a_block").join(side("b"), "b_block")
                       .mapInArrow(_compare(axes, width, least_cosine), "a bigint, b bigint, n bigint"))
    found = vectors.sparkSession.createDataFrame([], "a bigint, b bigint, n bigint")
    for result in results:
        found = found.union(result)
    found = written(found)
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.select("a", "b"))
    first = (distinct.join(counts, "id", "left").join(groups, distinct.id == groups.node, "left")
             .select("label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "id").alias("component_id")))
    linked = usable.join(first, ["label", "v"]).select("id", "n_links", "component_id")
    unlinked = rows.where(F.col("label").isNull() | v.isNull() | ~F.coalesce(finite, F.lit(False)))
    return linked.union(unlinked.select("id", F.lit(0).cast("bigint"), "id")).withColumnRenamed("id", id_col)


def near_vector_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links, group and whether it is its group's first, for every embedding."""
    return near_vectors(table(spark, source_dir, "embeddings")).withColumn("kept", F.expr("vec_id = component_id"))
