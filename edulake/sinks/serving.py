"""Serving tables written by streaming jobs, safe under batch replay.

`KeyedUpserts` is an upsert log: each micro-batch writes its changed rows
(absolute values, never increments) into its own folder `batch_id=N`,
overwriting that folder if the batch is replayed after a failure. The current
table is the newest row per key across folders. Once sixteen batches have
gathered, the next one merges all before it into a folder of its own, so a read
opens few folders however long a stream has run. Merged batches are past
replaying, and their folders stay for readers that have already opened them;
what is older than the newest merged folder may be deleted at any time later.

`BatchSnapshots` replaces the whole (small) table each batch: folder
`batch_id=N` holds the complete table as of batch N; readers take the newest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.sinks.warehouse import exists, list_children

_FOLDER = {"batch_id": re.compile(r"^batch_id=(\d+)$"), "merged_through": re.compile(r"^merged_through=(\d+)$")}
#: Batch folders that readers combine before a batch merges them.
MERGE_AFTER = 16


def _numbers(spark: SparkSession, path: str, kind: str, after: int = -1) -> Iterator[int]:
    """Numbers of the complete folders of a kind beyond `after`, newest first."""
    found = (_FOLDER[kind].match(name) for name in list_children(spark, path))
    for number in sorted((int(m.group(1)) for m in found if m and int(m.group(1)) > after), reverse=True):
        if exists(spark, f"{path}/{kind}={number:012d}/_SUCCESS"):
            yield number


class KeyedUpserts:
    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id:012d}")
        merged, batches = self._parts()
        settled = [b for b in batches if b < batch_id]  # only the newest batch can be replayed
        if len(settled) >= MERGE_AFTER:
            self._latest(merged, settled).write.mode("overwrite").parquet(f"{self.path}/merged_through={max(settled):012d}")

    def read(self) -> DataFrame | None:
        merged, batches = self._parts()
        return self._latest(merged, batches) if batches or merged >= 0 else None

    def _parts(self) -> tuple[int, list[int]]:
        """The last batch of the newest merged folder, or -1, and all batches after it."""
        merged = next(_numbers(self.spark, self.path, "merged_through"), -1)
        return merged, list(_numbers(self.spark, self.path, "batch_id", merged))

    def _latest(self, merged: int, batches: list[int]) -> DataFrame:
        folders = [f"merged_through={merged:012d}"] * (merged >= 0), [f"batch_id={b:012d}" for b in batches]
        parts = [self.spark.read.option("basePath", self.path).parquet(*[f"{self.path}/{f}" for f in group]) for group in folders if group]
        parts = [p.withColumnRenamed("merged_through", "batch_id") for p in parts]
        df = reduce(DataFrame.unionByName, parts).withColumn("batch_id", F.col("batch_id").cast("bigint"))
        values = [c for c in df.columns if c not in self.keys and c != "batch_id"]
        latest = df.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])


class BatchSnapshots:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id:012d}")

    def read(self) -> DataFrame | None:
        newest = next(_numbers(self.spark, self.path, "batch_id"), None)
        return None if newest is None else self.spark.read.parquet(f"{self.path}/batch_id={newest:012d}")
