"""The trie of conversation prefixes, with what conversations share and what sharing saves.

A prefix is known by a 128-bit digest of its turns. A count-min sketch of all
digests never counts too few, so an estimate of one proves that a prefix
belongs to one conversation, and so do all that follow it. Those tails are
returned where they stand. Only prefixes that may be shared, and the first
that isn't, are shuffled and grouped exactly.

No level of the trie waits for another. Each node has one representative, its
smallest conversation, which all its ancestors hold too. So what lies below a
node is a sum over its own members, of what each of them represents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.shared import written

SKETCH_ROWS = 4
#: Cells of a sketch row at most: 64 MB for all rows. With far more prefixes the sketch proves less, and more is shuffled.
MOST_CELLS = 1 << 24
SLICE = 1 << 16
#: Conversation ids that one row of a node's members spans.
BLOCK = 4096
KEY = ["depth", "k1", "k2"]


def _cells(k1: np.ndarray, k2: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    for row in range(SKETCH_ROWS):
        yield (k1 + np.int64(row) * k2) & np.int64(cells - 1)


def _add(counts: np.ndarray, more: np.ndarray) -> None:
    """Add counts; what is above two stays at two, which is as good as any higher count."""
    np.minimum(counts + more, 2, out=counts)


def count_prefixes(prefixes: DataFrame, cells: int) -> np.ndarray:
    """A count-min sketch of the digests ``k1, k2``: rows x ``cells`` counts of 0, 1 or 2 (more).

    Each task counts its own part. The parts are cut into slices and each
    slice is added up in one task, one part at a time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((SKETCH_ROWS, cells), np.uint8)
        for batch in batches:
            keys = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(2)]
            for row, at in zip(counts, _cells(*keys, cells)):
                at, n = np.unique(at, return_counts=True)
                row[at] = np.minimum(row[at] + n, 2)
        slices = counts.reshape(-1, min(SLICE, cells))
        used = np.flatnonzero(slices.any(1))
        for i in used:
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "counts": [slices[i].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, data in zip(*(c.to_pylist() for c in batch.columns)):
                part = np.frombuffer(data, np.uint8)
                _add(total.setdefault(i, np.zeros(len(part), np.uint8)), part)
        for i, counts in total.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "counts": [counts.tobytes()]})

    schema = "slice int, counts binary"
    parts = prefixes.select("k1", "k2").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema)
    sketch = np.zeros((SKETCH_ROWS * cells // min(SLICE, cells), min(SLICE, cells)), np.uint8)
    for r in parts.toLocalIterator():
        sketch[r["slice"]] = np.frombuffer(r["counts"], np.uint8)
    return sketch.reshape(SKETCH_ROWS, cells)


def _numbered(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, k1, k2, tokens, ends``: each conversation's prefixes by their digests, texts left behind."""
    content = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.xxhash64(*content).alias("h1"),
        F.xxhash64(F.lit(1), *content).alias("h2"),
        F.regexp_count(content[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("tokens"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", F.row_number().over(order).alias("depth"), F.lead(F.lit(False), 1, True).over(order).alias("ends"))
    # Each turn's hash depends on its place, so a sum without order stands for the sequence.
    return rows.select("conv_id", "depth", F.bit_xor(F.xxhash64("depth", "h1", "h2")).over(so_far).alias("k1"),
                       F.bit_xor(F.xxhash64("h2", "depth", "h1")).over(so_far).alias("k2"), "tokens", "ends")


def _screened(prefixes: DataFrame, sketch: np.ndarray) -> DataFrame:
    """Add ``tail``: 0 if a prefix may be shared, 1 if it is the first that isn't, 2 if it lies behind that."""
    shared = prefixes.sparkSession.sparkContext.broadcast(sketch)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, known = shared.value, None
        for batch in batches:
            convs, k1, k2 = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("conv_id", "k1", "k2"))
            single = np.zeros(len(convs), bool)
            for row, at in zip(sketch, _cells(k1, k2, sketch.shape[1])):
                single |= row[at] == 1
            place = np.arange(len(convs))
            begin = np.maximum.accumulate(np.where(np.diff(convs, prepend=convs[:1] - 1) != 0, place, 0))
            proven = np.maximum.accumulate(np.where(single, place, -1)) >= begin
            if known is not None:  # the conversation that the last batch ended in
                proven |= convs == known
            behind = proven & np.append(known is not None and len(convs) and convs[0] == known, proven[:-1] & (begin[1:] != place[1:]))
            known = convs[-1] if len(convs) and proven[-1] else None
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(proven.astype(np.int32) + behind, pa.int32())],
                                             [*batch.schema.names, "tail"])

    return prefixes.mapInArrow(screen, prefixes.withColumn("tail", F.lit(0)).schema)


def _end_digests(ends: DataFrame) -> DataFrame:
    """``depth, k1, k2, ends_sha256``: a digest of the ids in ``conv_id`` for each node, in order.

    Ids are joined in blocks first; a node's blocks then pass through the
    digest one at a time, so no task holds all ids of a common conversation.
    """
    blocks = ends.groupBy(*KEY, F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(F.array_join(
        F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            for *key, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield _digests(done)
            done = []
        if node is not None:
            yield _digests([(*node, state.hexdigest())])

    return (blocks.repartition(*KEY).sortWithinPartitions(*KEY, "block")
            .mapInArrow(digest, "depth int, k1 bigint, k2 bigint, ends_sha256 string"))


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*KEY, "ends_sha256"])


def prefix_trie(turns: DataFrame, without_turns: DataFrame | None = None, most_cells: int = MOST_CELLS) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node's ``conv_id`` is its smallest member, ``depth`` its number of turns
    (0: the root), ``parent_conv_id`` its parent's ``conv_id``, ``n_convs`` its
    members, ``n_children`` its children, ``n_leaves`` the childless nodes from
    it on, ``saved_tokens`` the words that needn't be read again where prefixes
    from it on are shared, and ``ends_sha256`` a digest of the members that end
    in it.

    Turns go by ``turn``, NULL first; ties by content. NULL roles and texts are
    empty; turns with a NULL ``conv_id`` belong to no conversation and are left
    out. ``without_turns`` (``conv_id``) names conversations that may have no
    turn; they end in the root. Without any conversation there is no node.
    """
    prefixes = written(_numbered(turns))
    n = prefixes.count()
    cells = 1 << min(max(10, (2 * n).bit_length()), most_cells.bit_length() - 1)
    screened = written(_screened(prefixes, count_prefixes(prefixes, cells)))
    own = F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)
    nobody = F.sha2(F.lit(b""), 256)
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    tails = screened.where("tail = 2").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), F.col("conv_id").alias("parent_conv_id"),
        one.alias("n_convs"), F.when(F.col("ends"), 0).otherwise(1).cast("bigint").alias("n_children"),
        one.alias("n_leaves"), none.alias("saved_tokens"), F.when(F.col("ends"), own).otherwise(nobody).alias("ends_sha256"))

    rows = screened.where("tail < 2")
    nodes = rows.groupBy(*KEY).agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("members"),
                                   F.bool_and("ends").alias("childless"))
    # A common first turn is a skewed key here, which Spark splits: nothing below relies on the join's partitions.
    rows = rows.join(nodes, KEY)
    represents = F.col("conv_id") == F.col("first")
    along = Window.partitionBy("conv_id").orderBy("depth")
    onwards = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    goes_on = (F.col("tail") == 1) & ~F.col("ends")
    rows = written(rows.select(
        "conv_id", *KEY, "members", "first", "ends",
        F.lag("first").over(along).alias("parent"),
        F.when(goes_on | F.lead(represents).over(along), 1).otherwise(0).alias("child"),
        F.max(F.when(goes_on | (represents & F.col("childless")), 1).otherwise(0)).over(onwards).alias("leaf"),
        F.sum(F.when(represents, (F.col("members") - 1) * F.col("tokens")).otherwise(0)).over(onwards).alias("saved"),
        represents.alias("represents")))
    ends = _end_digests(rows.where("ends").select("conv_id", *KEY))

    convs = rows.where("depth = 1").select("conv_id", F.col("represents").cast("int").alias("child"), "leaf", "saved",
                                           F.lit(False).alias("ends"))
    if without_turns is not None:
        empty = (without_turns.select(F.col("conv_id").cast("bigint").alias("conv_id")).dropna().distinct()
                 .join(convs.select("conv_id"), "conv_id", "left_anti"))
        convs = convs.union(empty.select("conv_id", F.lit(0), F.lit(0), none, F.lit(True)))
        convs = written(convs)
    root = convs.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("child").alias("n_children"),
                     F.greatest(F.sum("leaf"), F.lit(1)).alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    root_key = [F.lit(0).alias("depth"), none.alias("k1"), none.alias("k2")]
    root = root.where("n_convs > 0").select(*root_key, "conv_id", F.lit(None).cast("bigint").alias("parent_conv_id"),
                                            "n_convs", "n_children", "n_leaves", "saved_tokens")
    root_ends = _end_digests(convs.where("ends").select("conv_id", *root_key))
    # The smallest member is also its parent's member, so any member knows the parent's representative.
    shared = rows.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent_conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    smallest = convs.agg(F.min("conv_id")).first()[0]
    shared = shared.withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(smallest).cast("bigint")))
    known = shared.union(root).join(ends.union(root_ends), KEY, "left")
    return known.select("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256")).union(tails)
