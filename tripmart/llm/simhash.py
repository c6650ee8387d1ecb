"""SimHash near-duplicates: fingerprints within a few bits, found through counts of set bits.

A fingerprint's 64 bits form 32 segments of two; the number of set bits in
each is a point in 32 dimensions. Fingerprints that differ in d bits lie at a
Manhattan distance of at most d. The segments form six blocks. At most three
blocks can differ between points at a distance of up to three, so such points
agree on at least three blocks: they share one of the 20 grid cells that the
counts of three blocks make. The exact bit distance decides inside a cell.

A cell's members are joined to a spanning forest, not to all pairs, so a large
group of near copies yields as many links as members, not their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.components import connected_components
from tripmart.llm.shared import map_columns, table, written

#: Members of a cell that one task compares; larger cells are compared in pairs of parts of half the size.
CELL_MEMBERS = 40_000
SMALL_CELL = 16


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer; 0 without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    n = max(1, len(tokens) - words + 1)
    starts, ends = np.append(0, ends[:-1] + 1)[:n].tolist(), ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], np.dtype("<u8"))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``<id_col>, fingerprint`` (bigint) of every text: shingles of ``words`` words, repeats counted."""
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("fingerprint", T.LongType())])
    return map_columns(docs.select(id_col, text_col),
                       lambda: lambda ids, texts: [ids, [fingerprint(t, words) for t in texts]], schema)


def _cells(marks: DataFrame, max_bits: int) -> DataFrame:
    """``cell, fingerprint``: each fingerprint under the counts of every choice of ``max_bits`` blocks."""
    blocks = [sum(3 << (2 * s) for s in part.tolist()) for part in np.array_split(np.arange(32), 2 * max_bits)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    masks = [signed(sum(choice)) for choice in combinations(blocks, max_bits)]
    x = F.col("fingerprint")
    # Set bits of each two-bit segment, in place: both set, else one of them.
    upper, low_bits = F.shiftrightunsigned(x, 1), F.lit(0x5555555555555555)
    counts = (F.shiftleft(upper.bitwiseAND(x).bitwiseAND(low_bits), 1)
              .bitwiseOR(upper.bitwiseXOR(x).bitwiseAND(low_bits)))
    cells = F.transform(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("mask")) for i, m in enumerate(masks)]),
                        lambda m: F.xxhash64(m.i, F.col("counts").bitwiseAND(m.mask)))
    return marks.select(x, counts.alias("counts")).select(F.explode(cells).alias("cell"), "fingerprint")


def link_members(members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all of ``members`` which steps of up to ``max_bits`` bits connect.

    Members are ordered by their number of set bits, whose difference is a
    lower bound of the distance; only the range that it leaves is compared.
    """
    weight = np.bitwise_count(members)
    order = np.argsort(weight, kind="stable")
    left, weight = members[order], weight[order].astype(np.int16)
    found_a, found_b = [], []
    queue: list = []
    while len(left):
        if not queue:
            queue, left, weight = [left[0]], left[1:], weight[1:]
        x = queue.pop()
        w = int(np.bitwise_count(x))
        lo, hi = np.searchsorted(weight, [w - max_bits, w + max_bits + 1])
        near = lo + np.flatnonzero(np.bitwise_count(left[lo:hi] ^ x) <= max_bits)
        if len(near):
            found_a.append(np.full(len(near), x))
            found_b.append(left[near])
            queue += list(left[near])
            left, weight = np.delete(left, near), np.delete(weight, near)
    none = members[:0]
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


def _link_cells(max_bits: int):
    """Links inside each cell of a partition sorted by cell; members of too large a cell come back without one."""
    names = ["a", "b", "cell"]

    def out(a, b, cell=None) -> pa.RecordBatch:
        cells = pa.nulls(len(a), pa.int64()) if cell is None else pa.array(np.full(len(a), cell))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), cells], names)

    def linked(cells: np.ndarray, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1 if len(cells) else 0))
        sizes = np.diff(np.append(starts, len(cells)))
        size = np.repeat(sizes, sizes)
        for step in range(1, SMALL_CELL):
            i = np.flatnonzero((size[:-step] <= SMALL_CELL) & (cells[:-step] == cells[step:]))
            i = i[np.bitwise_count(marks[i] ^ marks[i + step]) <= max_bits]
            if len(i):
                yield out(marks[i], marks[i + step])
        for a, n in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
            yield out(*link_members(marks[a:a + n], max_bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, marks, large = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        for batch in batches:
            new = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            cells, marks = np.append(cells, new[0]), np.append(marks, new[1])
            last = int(np.searchsorted(cells == cells[-1], True))  # the last cell may go on
            if last:
                if cells[0] == large:
                    n = int(np.count_nonzero(cells == large))
                    yield out(marks[:n], marks[:n], large)
                    cells, marks, last, large = cells[n:], marks[n:], last - n, None
                yield from linked(cells[:last], marks[:last])
                cells, marks = cells[last:], marks[last:]
            if len(cells) > CELL_MEMBERS or cells[0] == large:
                large = cells[0]
                yield out(marks, marks, large)
                cells, marks = cells[:0], marks[:0]
        if len(cells):
            yield from linked(cells, marks)

    return run


def _links(cells: DataFrame, max_bits: int) -> DataFrame:
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        _link_cells(max_bits), "a bigint, b bigint, cell bigint")


def link_fingerprints(marks: DataFrame, max_bits: int = 3) -> DataFrame:
    """``a, b``: links between distinct fingerprints within ``max_bits`` bits.

    Not every such pair, but enough to connect all that a chain of such pairs
    connects. A cell with more than ``CELL_MEMBERS`` members is dealt out as
    pairs of parts, each small enough for a task.
    """
    links = written(_links(_cells(marks, max_bits), max_bits))
    large = links.where("cell is not null").select("cell", F.col("a").alias("fingerprint"))
    parts = (large.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
             .select("cell", F.ceil(F.col("n") / (CELL_MEMBERS // 4)).alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), "parts")
    pairs = large.join(parts, "cell").select(
        "cell", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    pairs = pairs.select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                         "fingerprint")
    links = links.where("cell is null").select("a", "b")
    return links.union(_links(pairs, max_bits).select("a", "b")) if large.take(1) else links


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                   max_bits: int = 3) -> DataFrame:
    """``<id_col>, fingerprint, component_id``: near-duplicate groups of texts.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked,
    and ``component_id`` is the smallest id that links reach, the text's own
    included. A NULL or empty text has fingerprint 0, linked like any other.
    Rows with a NULL id take part without lending their id; repeated rows give
    repeated rows.
    """
    marks = written(fingerprints(docs, id_col, text_col, words))
    first = marks.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    groups = connected_components(link_fingerprints(first.select("fingerprint"), max_bits))
    grouped = written(first.join(groups, first.fingerprint == groups.node, "left")
                      .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    found = simhash_groups(table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
