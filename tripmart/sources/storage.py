"""Versioned table snapshots on shared storage.

Parquet has no UPDATE or MERGE, so a changing table is written as a series of
complete snapshots ``<root>/<table>/v=000001``, ``v=000002``, ... Readers take
the highest snapshot that finished writing (it holds ``_SUCCESS``), so a
writer never overwrites a path a running plan is reading, and a crashed write
is simply ignored. One writer per table is assumed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.session import storage_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of the files at ``paths`` (files, or folders of files)."""
    seen = hashlib.sha1()
    for path in paths:
        fs, jpath = _fs(spark, path)
        for status in (fs.listStatus(jpath) if fs.exists(jpath) else []):
            seen.update(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}\n".encode())
    return seen.hexdigest()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared folder as Parquet and read back.

    Cuts the lineage like a checkpoint, but readers take only the columns they use.
    """
    path = f"{storage_root(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class SnapshotStore:
    """Tables kept as numbered, immutable snapshots under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.last_version = 0

    def _dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _all_versions(self, table: str) -> list[int]:
        """Every version folder, finished or not."""
        return sorted(int(n[2:]) for n in list_children(self.spark, self._dir(table)) if n.startswith("v="))

    def versions(self, table: str) -> list[int]:
        names = list_children(self.spark, self._dir(table))
        first = max((int(n[6:]) for n in names if n.startswith("start=")), default=0)
        return sorted(int(n[2:]) for n in names if n.startswith("v=") and int(n[2:]) >= first
                      and path_exists(self.spark, f"{self._dir(table)}/{n}/_SUCCESS"))

    def drop(self, table: str) -> None:
        """Let readers see only what is written from now on. Earlier versions stay on disk, unread."""
        existing = self._all_versions(table)
        if existing:
            fs, jpath = _fs(self.spark, f"{self._dir(table)}/start={existing[-1] + 1:06d}")
            fs.mkdirs(jpath)

    def current_path(self, table: str) -> str | None:
        versions = self.versions(table)
        return f"{self._dir(table)}/v={versions[-1]:06d}" if versions else None

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    def read(self, table: str) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"table {table} has no snapshot under {self.root}")
        return self.spark.read.parquet(path)

    def read_version(self, table: str, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self._dir(table)}/v={version:06d}")

    def read_all(self, table: str, schema: str | None = None) -> DataFrame | None:
        """Union of every finished part of an append-only table (None when it has none).

        Partitioned tables need their ``schema``, as a part without rows has no files to tell it.
        """
        versions = self.versions(table)
        if not versions:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[f"{self._dir(table)}/v={v:06d}" for v in versions])

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None, fmt: str = "parquet",
              options: dict | None = None) -> DataFrame:
        """Write ``df`` as the next snapshot of ``table`` and return a reader of it (Parquet tables).

        The version number is past every existing folder, finished or not, so
        a write never replaces anything; a folder left by a failed write is
        simply never read. Reading back the written files also cuts the
        lineage of the plan that produced them.
        """
        existing = self._all_versions(table)
        nxt = (existing[-1] + 1) if existing else 1
        path = f"{self._dir(table)}/v={nxt:06d}"
        writer = df.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(fmt).save(path)
        self.last_version = nxt
        return self.spark.read.schema(df.schema).parquet(path) if fmt == "parquet" else None

    def write_parts(self, table: str, parts: dict[str, DataFrame], fmt: str = "parquet",
                    options: dict | None = None) -> None:
        """Write the next snapshot of ``table`` folder by folder (``{"part=1": rows, ...}``), read like a partitioned one.

        A partitioned write sorts each task's rows by partition, so it holds
        them all; here rows go straight to their file, however many a task has.
        """
        path = f"{self._dir(table)}/v={max(self._all_versions(table), default=0) + 1:06d}"
        for folder, df in parts.items():
            df.write.mode("errorifexists").options(**(options or {})).format(fmt).save(f"{path}/{folder}")
        fs, done = _fs(self.spark, f"{path}/_SUCCESS")
        fs.create(done).close()

    def append(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Add ``df`` as a new part of an append-only table; readers use ``read_all``."""
        return self.write(table, df, partition_by)


class BucketedTable:
    """A table in hash buckets of its key, so that a change rewrites the buckets it touches and no other.

    A write is one version folder with a subfolder for each bucket it holds;
    a bucket's rows are those of the last finished version that has it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 64):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets of the keys in ``rows``: at most as many numbers as there are buckets."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def current(self) -> dict[int, str]:
        """The folder that holds each bucket."""
        folders = {}
        for version in sorted(n for n in list_children(self.spark, self.path) if n.startswith("v=")):
            names = list_children(self.spark, f"{self.path}/{version}")
            if "_SUCCESS" in names:
                folders |= {int(n[7:]): f"{self.path}/{version}/{n}" for n in names if n.startswith("bucket=")}
        return folders

    def read(self, schema: StructType, buckets: list[int] | None = None) -> DataFrame:
        paths = [p for b, p in self.current().items() if buckets is None or b in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame) -> None:
        """Store ``rows``: everything that the buckets in them hold from now on."""
        taken = [int(n[2:]) for n in list_children(self.spark, self.path) if n.startswith("v=")]
        (rows.withColumn("bucket", self.bucket()).repartition("bucket").write.mode("errorifexists")
         .partitionBy("bucket").parquet(f"{self.path}/v={max(taken, default=0) + 1:09d}"))


def write_batch(spark: SparkSession, root: str, batch_id: int, df: DataFrame) -> None:
    """Write one micro-batch's output to a fresh attempt folder ``<root>/batch=<id>/attempt=<n>``.

    A replayed batch writes a new attempt instead of replacing the old one;
    ``read_batches`` takes one finished attempt per batch.
    """
    folder = f"{root}/batch={batch_id:09d}"
    attempts = [int(n.split("=")[1]) for n in list_children(spark, folder) if n.startswith("attempt=")]
    nxt = (max(attempts) + 1) if attempts else 1
    df.write.mode("errorifexists").parquet(f"{folder}/attempt={nxt:04d}")


def read_batches(spark: SparkSession, root: str, before: int | None = None,
                 numbered: bool = False) -> DataFrame | None:
    """One finished attempt of each micro-batch under ``root`` (None when there is none).

    ``before`` leaves out batches from that number on; ``numbered`` adds each row's batch number as ``batch``.
    """
    paths = []
    for batch in list_children(spark, root):
        if not batch.startswith("batch=") or (before is not None and int(batch[6:]) >= before):
            continue
        done = [a for a in list_children(spark, f"{root}/{batch}")
                if a.startswith("attempt=") and path_exists(spark, f"{root}/{batch}/{a}/_SUCCESS")]
        if done:
            paths.append(f"{root}/{batch}/{done[-1]}")
    if not paths:
        return None
    return spark.read.option("basePath", root).parquet(*paths).drop("attempt", *([] if numbered else ["batch"]))
