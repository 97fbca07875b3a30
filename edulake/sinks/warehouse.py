"""Table sinks: partitioned Parquet tables under one warehouse root.

- `replace_partitions` rewrites only the (dt, dn) partitions present in the
  data (dynamic partition overwrite), so rerunning a day changes nothing. Told
  what the data cover, it also records which partitions of that have no rows
  any more, and `read` leaves those out.
- `published` does the same and returns the rows written, safe from other jobs
  that replace the same partitions.
- `replace_table` rewrites an undated table as a whole.
- `write_bucketed` keeps a catalog table bucketed and sorted on a key, so a
  join of two such tables on that key needs no shuffle.
- `snapshot` writes a new, never-overwritten version of a table; readers take
  the newest complete one. It is how a job cuts lineage or replaces a table it
  is still reading.

Small tables can be written through a `rebalance` hint on the partition
columns (`compact=True`): AQE then sizes the output files, instead of every
task leaving a tiny file per partition, and never funnels a day into one task
as `coalesce(1)` would. Large tables are written by the tasks that computed
them, without that extra shuffle.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{8})$")
#: Stands for empty text in the name of a partition folder, which would turn it into NULL.
EMPTY_TEXT = "__empty__"


def _named(df: DataFrame, cols: list[str]) -> DataFrame:
    """Partition columns as their folders are named."""
    texts = [c for c in cols if dict(df.dtypes)[c] == "string"]
    return df.withColumns({c: F.when(F.col(c) == "", EMPTY_TEXT).otherwise(F.col(c)) for c in texts}) if texts else df


def _in_partitions(partitions: set[tuple], cols: list[str]) -> Column:
    """Whether a row lies in one of some partitions, given by their folders' names."""
    found = F.lit(False)
    for values in partitions:
        same = F.lit(True)
        for c, value in zip(cols, values, strict=True):
            same = same & F.col(c).eqNullSafe(F.lit(value))
        found = found | same
    return found


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty when it does not exist)."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def lineage_dir(spark: SparkSession, fallback: str) -> str:
    """The shared folder named by `spark.checkpoint.dir`; `fallback` only when unset."""
    conf = spark.sparkContext.getConf()
    value = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not value:
        value = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


class Scratch:
    """Intermediate tables of one run, in a new folder of their own under `base`.

    A table is written once and read back, which cuts its lineage and survives
    the loss of executors.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.folder = f"{base}/scratch-{uuid.uuid4().hex}"
        self.paths: list[str] = []
        self.written = 0

    def write(self, df: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/{self.written:06d}"
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_last(self, n: int) -> None:
        """Delete all tables written so far but the last `n`."""
        for path in self.paths[:-n]:
            fs, hpath = _hadoop_fs(self.spark, path)
            fs.delete(hpath, True)
        self.paths = self.paths[-n:]


class Warehouse:
    """A folder of tables, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tag = hashlib.sha1(self.root.encode()).hexdigest()[:10]

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Warehouse under `spark.sql.warehouse.dir`, one per input folder.

        Outputs of different input folders never mix, and a rerun over the same
        inputs finds its own earlier tables and checkpoints.
        """
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{base}/edulake_{tag}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def lineage(self) -> str:
        """This warehouse's folder under `spark.checkpoint.dir` (set to a folder
        of the warehouse only when the session names none)."""
        base = lineage_dir(self.spark, f"{self.root}/_lineage")
        return f"{base}/edulake_{self._tag}"

    def scratch(self) -> Scratch:
        return Scratch(self.spark, self.lineage())

    def checkpoint(self, name: str) -> str:
        """Checkpoint location of a streaming job, in the shared checkpoint folder."""
        return f"{self.lineage()}/streams/{name}"

    def serving(self, name: str) -> str:
        """Where a streaming job keeps its serving table: beside its checkpoint.

        Both begin and end together, so a job that starts anew in another
        checkpoint folder neither overwrites nor reads an earlier run's table.
        """
        return f"{self.lineage()}/serving/{name}"

    # -- plain partitioned tables -------------------------------------------------

    def replace_partitions(self, df: DataFrame, table: str, partition_cols=("dt", "dn"), compact: bool = False,
                           compression: str | None = None, max_records_per_file: int | None = None,
                           covers: dict[str, list[str]] | None = None, open_files: int = 0) -> None:
        """Overwrite only the partitions present in `df`; keep all others.

        `covers` names the values of some partition columns for which `df` holds
        every row there is, such as one day, or `{}` for the whole table. Other
        partitions with these values have become empty.

        `compact` first rebalances rows on the partition columns so each
        partition gets a few files of AQE's advisory size: right for small
        tables written from many tasks, wrong for large ones, where the
        extra shuffle of everything costs more than the files it saves.
        `compression` (e.g. snappy, zstd, gzip) and `max_records_per_file`
        control the file format and size of the written partitions.
        With `open_files`, a task writes up to so many partitions side by side
        instead of sorting its rows by partition first, which spills when they
        are many and wide. Each open file holds a row group in memory.
        """
        cols = list(partition_cols)
        rows = df = _named(df, cols)
        if compact:
            df = df.hint("rebalance", *cols)
        writer = (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*cols)
        )
        if compression:
            writer = writer.option("compression", compression)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        with self._setting("spark.sql.maxConcurrentOutputFileWriters", str(open_files)):
            writer.parquet(self.path(table))
        self._record_emptied(rows, table, cols, covers)

    @contextmanager
    def _setting(self, key: str, value: str) -> Iterator[None]:
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, value)
        try:
            yield
        finally:
            self.spark.conf.set(key, before)

    def published(self, df: DataFrame, table: str, **options) -> DataFrame:
        """`replace_partitions`; returns the rows from a copy that belongs to this run.

        Another job may replace the same partitions at any time, which deletes
        the files a reader of the table has listed. The copy stays.
        """
        rows = self.scratch().write(df)
        self.replace_partitions(rows, table, **options)
        return rows

    def _emptied(self, table: str) -> set[tuple]:
        """Partitions without rows whose old files are still there; as many as partitions at most."""
        recorded = self.read_snapshot(f"{table}_emptied")
        return set() if recorded is None else {tuple(r) for r in recorded.collect()}

    def _record_emptied(self, rows: DataFrame, table: str, cols: list[str], covers: dict[str, list[str]] | None) -> None:
        before = self._emptied(table)
        if covers is None and not before:
            return

        def partitions(df: DataFrame) -> set[tuple]:
            return {tuple(r) for r in df.select(*[F.col(c).cast("string") for c in cols]).distinct().collect()}

        emptied = set(before)
        if covers is not None and any("=" in name for name in list_children(self.spark, self.path(table))):
            stored = self._files(table)
            for c, values in covers.items():
                stored = stored.where(F.col(c).isin(values))
            emptied |= partitions(stored)
        emptied -= partitions(rows)
        if emptied != before:
            schema = ", ".join(f"`{c}` string" for c in cols)
            self.write_snapshot(self.spark.createDataFrame(list(emptied), schema), f"{table}_emptied")

    def append(self, df: DataFrame, table: str, partition_cols=("dt", "dn")) -> None:
        """Append into dynamic partitions (a rerun duplicates: prefer replace)."""
        cols = list(partition_cols)
        df, emptied = _named(df, cols), self._emptied(table)
        if emptied:
            again = _in_partitions(emptied, cols)
            self.replace_partitions(df.where(again), table, cols)
            df = df.where(~again)
        df.write.mode("append").partitionBy(*cols).parquet(self.path(table))

    def replace_table(self, df: DataFrame, table: str, partition_cols=("dn",)) -> None:
        """Overwrite a whole table (undated dimensions)."""
        cols = list(partition_cols)
        df = _named(df, cols)
        writer = df.hint("rebalance", *cols).write.mode("overwrite") if cols else df.write.mode("overwrite")
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read a table back; partition values stay text (`dt` is never an int)."""
        df, emptied = self._files(table), self._emptied(table)
        if emptied:
            df = df.where(~_in_partitions(emptied, self.read_snapshot(f"{table}_emptied").columns))
        return df.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in ("dt", "dn") if c in df.columns})

    def _files(self, table: str) -> DataFrame:
        key = "spark.sql.sources.partitionColumnTypeInference.enabled"
        prev = self.spark.conf.get(key)
        self.spark.conf.set(key, "false")
        try:
            return self.spark.read.option("basePath", self.path(table)).parquet(self.path(table))
        finally:
            self.spark.conf.set(key, prev)

    def read_partition(self, table: str, **where: str) -> DataFrame:
        df = self.read(table)
        for k, v in where.items():
            df = df.where(F.col(k) == v)
        return df

    # -- bucketed catalog tables -----------------------------------------------------

    def catalog_name(self, table: str) -> str:
        return f"{table}_{self._tag}"

    def write_bucketed(self, df: DataFrame, table: str, key: str, buckets: int = 10,
                       partition_cols=("dt", "dn")) -> str:
        """Replace the loaded partitions of a table bucketed and sorted on `key`.

        The table is registered in the session catalog under a name tied to this
        warehouse and returned, so `spark.table(name)` reads it with its
        bucketing known to the planner.
        """
        name = self.catalog_name(table)
        cols = list(partition_cols)
        ordered = df.select(*[c for c in df.columns if c not in cols], *cols)
        if not self.spark.catalog.tableExists(name):
            (
                ordered.limit(0).write.format("parquet").mode("append")
                .option("path", self.path(table))
                .partitionBy(*cols).bucketBy(buckets, key).sortBy(key)
                .saveAsTable(name)
            )
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        prev = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            ordered.write.insertInto(name, overwrite=True)
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
        return name

    # -- versioned snapshots ------------------------------------------------------------

    def versions(self, table: str) -> list[int]:
        out = []
        for name in list_children(self.spark, self.path(table)):
            m = _VERSION.match(name)
            if m and exists(self.spark, f"{self.path(table)}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def write_snapshot(self, df: DataFrame, table: str, version: int | None = None) -> int:
        """Write `df` as a new version; earlier versions are never touched."""
        if version is None:
            existing = self.versions(table)
            version = (existing[-1] + 1) if existing else 1
        df.write.mode("overwrite").parquet(f"{self.path(table)}/v{version:08d}")
        return version

    def read_snapshot(self, table: str, version: int | None = None) -> DataFrame | None:
        """The newest complete version (or the given one); None before the first."""
        if version is None:
            existing = self.versions(table)
            if not existing:
                return None
            version = existing[-1]
        return self.spark.read.parquet(f"{self.path(table)}/v{version:08d}")

    def read_snapshots(self, tables: list[str]) -> DataFrame:
        """The newest complete versions of several tables of one schema, as one."""
        return self.spark.read.parquet(*[f"{self.path(t)}/v{self.versions(t)[-1]:08d}" for t in tables])
