"""Append-only table store with a commit log.

Every write lands in a fresh version folder, ``<root>/<table>/version=<v>/``,
partitioned further as the caller asks (usually by ``season``).  A write
becomes visible only when a commit record names it: the commit log holds
rows ``(table_name, <key columns>, version)``, and each key of a table reads
the rows of its latest committed version.  Hence:

* a rerun replaces a key's rows by committing a newer version; rows are
  never appended twice and nothing from an earlier run is deleted;
* one commit write can cover several tables, so they switch together;
* a run that stops part-way leaves only uncommitted folders, which no
  reader sees, so a restart simply writes again;
* replaying the same version (a streaming micro-batch after a failure)
  rewrites the same folder and the same commit, so it is idempotent.

Superseded versions stay on storage until a retention job removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources.store import is_complete, list_children

VERSION = "version"
TABLE = "table_name"


def new_version() -> str:
    """A version id that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def batch_version(batch_id: int) -> str:
    """The version id of a streaming micro-batch (the same id on replay)."""
    return f"{batch_id:020d}-batch"


SNAPSHOT = "-snapshot-"


def snapshot_version(after: str, table: str) -> str:
    """A version that sorts just after ``after`` and marks a full snapshot of ``table``."""
    return f"{after}{SNAPSHOT}{table}"


class VersionedStore:
    """Versioned tables under ``root`` sharing one commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def write(self, table: str, df: DataFrame, version: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` as ``version`` of ``table`` (not yet visible).

        A partitioned write is rebalanced on its partition columns first:
        adaptive execution splits an oversized partition (a season holding a
        large share of the rows) and merges small ones, so files come out
        evenly sized rather than one per task and partition value.
        """
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_path(table)}/{VERSION}={version}")

    def commit(self, entries: DataFrame, version: str) -> None:
        """Make ``version`` current for each ``(table_name, keys...)`` row of ``entries``."""
        (entries.withColumn(VERSION, F.lit(version)).hint("rebalance")
         .write.mode("overwrite").parquet(f"{self._log_path}/{VERSION}={version}"))

    def entries(self, tables: Sequence[str], keys: DataFrame | None = None) -> DataFrame:
        """Commit rows naming every table in ``tables`` for every key row of ``keys``."""
        names = F.explode(F.array(*[F.lit(t) for t in tables])).alias(TABLE)
        if keys is None:
            return self.spark.range(1).select(names)
        return keys.select(names, *keys.columns)

    def committed_versions(self) -> list[str]:
        """Versions whose commit record finished writing, oldest first."""
        names = [n for n in list_children(self.spark, self._log_path) if n.startswith(f"{VERSION}=")]
        return [n.split("=", 1)[1] for n in names if is_complete(self.spark, f"{self._log_path}/{n}")]

    def commits(self, table: str | None = None) -> DataFrame | None:
        """Finished commit rows (None before the first commit).

        With ``table``, commits older than that table's latest snapshot are
        skipped: the snapshot names every current key of the table.
        """
        versions = self.committed_versions()
        if table is not None:
            snaps = [v for v in versions if v.endswith(f"{SNAPSHOT}{table}")]
            if snaps:
                versions = [v for v in versions if v >= snaps[-1]]
        if not versions:
            return None
        paths = [f"{self._log_path}/{VERSION}={v}" for v in versions]
        return (self.spark.read.option("mergeSchema", "true").parquet(*paths)
                .withColumn(VERSION, F.col(VERSION).cast("string")))

    def current_keys(self, table: str, keys: Sequence[str]) -> DataFrame | None:
        """The latest committed version of each key of ``table``."""
        commits = self.commits(table)
        if commits is None:
            return None
        mine = commits.where(F.col(TABLE) == F.lit(table))
        return mine.groupBy(*keys).agg(F.max(VERSION).alias(VERSION))

    def read(self, table: str, keys: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
        """Current rows of ``table``: each key's rows from its latest committed version.

        ``schema`` (the table's columns, partition columns included) is used
        for the scan and for the empty result before any commit.
        """
        current = self.current_keys(table, keys)
        versions = [] if current is None else [r[0] for r in current.select(VERSION).distinct().collect()]
        paths = [f"{self.table_path(table)}/{VERSION}={v}" for v in versions
                 if is_complete(self.spark, f"{self.table_path(table)}/{VERSION}={v}")]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {table} has no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", self.table_path(table))
        if schema is not None:
            reader = reader.schema(T.StructType([*schema.fields, T.StructField(VERSION, T.StringType())]))
        data = reader.parquet(*paths).withColumn(VERSION, F.col(VERSION).cast("string"))
        out = data.join(current, [*keys, VERSION], "left_semi").drop(VERSION)
        return out.select(*[f.name for f in schema.fields]) if schema is not None else out

    def compact(self, table: str, keys: Sequence[str], schema: T.StructType,
                partition_by: Sequence[str] = ()) -> str | None:
        """Rewrite the current rows of ``table`` as one snapshot version and commit it.

        ``partition_by`` must be the layout the table's other versions use,
        since one read spans the snapshot and the versions after it.
        Later reads of the table start from the snapshot, so the number of
        version folders and commit records a read touches stays bounded
        however many small versions (micro-batches, reloads) came before.
        Returns the snapshot version, or None when nothing is committed.
        """
        versions = self.committed_versions()
        if not versions:
            return None
        current = self.read(table, keys, schema)
        version = snapshot_version(versions[-1], table)
        self.write(table, current, version, partition_by)
        key_rows = current.select(*keys).distinct()
        self.commit(self.entries([table], key_rows), version)
        return version
