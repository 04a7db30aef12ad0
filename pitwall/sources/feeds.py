"""Readers for the landed feeds.

A feed lives at ``<root>/<name>.parquet`` (one file or a folder of files).
Batch reads cast every declared column to its declared type and keep any
extra columns after them, so upstream additions flow through.  Stream reads
use the declared schema (file streams cannot infer one) and are what the
live views consume.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pitwall.operators.relational import union_rounds
from pitwall.sources.airport_list import parse_airport_lines
from pitwall.sources.schemas import feed_schema


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a frame's declared columns to the feed's types; extras pass through."""
    schema = feed_schema(name)
    declared = [f.name for f in schema.fields]
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


# Files up to this size have their types read by the tasks of one job; larger ones, of which there are few, by Spark's own inference.
SMALL_FILE_BYTES = 16 * 1024 * 1024


def _files_by_schema(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, those with the same stored schema together; one job reads the schemas of all small files."""

    def stored_schemas(batches):
        for batch in batches:
            found = []
            for content in batch.column(1):
                file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                spark_schema = (file.metadata.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata", b"")
                found.append(str(file.schema).split("\n", 1)[1] + spark_schema.decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["path", "stored"])

    files = spark.read.format("binaryFile").load(path)
    small = F.col("length") <= SMALL_FILE_BYTES
    alike = (files.where(small).select("path", "content").mapInArrow(stored_schemas, "path string, stored string")
             .groupBy("stored").agg(F.array_sort(F.collect_list("path")).alias("paths")).select("paths").collect())
    return sorted([r.paths for r in alike] + [[r.path] for r in files.where(~small).select("path").collect()])


def _read_mixed_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read files that give a column different types: alike files together, each group cast to the declared types.

    A column without gaps is often written as integers, for instance.  Only
    columns with several types part the files, so there are few groups.  A
    type that a file can't be cast from is an error, never a lost value.
    """
    alike = _files_by_schema(spark, path)
    schemas = [{f.name: f.dataType for f in spark.read.parquet(files[0]).schema.fields} for files in alike]
    types: dict[str, set] = {}
    for schema in schemas:
        for column, kind in schema.items():
            types.setdefault(column, set()).add(kind)
    mixed = {column: min(kinds, key=str) for column, kinds in types.items() if len(kinds) > 1}
    groups: dict[tuple, tuple[list, dict]] = {}
    for files, schema in zip(alike, schemas):
        listed, columns = groups.setdefault(tuple(schema.get(c, first) for c, first in mixed.items()), ([], {}))
        listed.extend(files)
        columns.update(schema)
    frames = [conform(spark.read.schema(StructType([StructField(c, t) for c, t in columns.items()])).parquet(*listed), name)
              for listed, columns in groups.values()]
    return union_rounds(frames)


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed feed with its declared schema.

    The columns of all its files count, so a file that lacks a column hides
    nothing in the others; files may also store a column with different types.
    """
    path = feed_path(root, name)
    try:
        return conform(spark.read.option("mergeSchema", "true").parquet(path), name)
    except (PySparkException, Py4JJavaError) as error:  # a conflict shows in a task that compares files, or on the driver
        if "CANNOT_MERGE" not in str(error):
            raise
    return _read_mixed_files(spark, path, name)


# The classifications of a race weekend, by session.
SESSIONS = {"race": "race_results", "qualifying": "qualifying_results", "sprint": "sprint_results"}


def session_results(spark: SparkSession, root: str) -> DataFrame:
    """All landed classifications in one table, with their ``session``; every row and value is kept as it landed."""
    return union_rounds([read_feed(spark, root, feed).select(F.lit(session).alias("session"), *feed_schema(feed).names)
                         for session, feed in SESSIONS.items()])


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def read_feed_stream(spark: SparkSession, root: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a landed feed as a file stream with its declared schema.

    A folder feed is streamed as it is, so new files landing in it become
    new micro-batches.  A single landed file is streamed through its parent
    folder with a name filter.
    """
    path = feed_path(root, name)
    reader = spark.readStream.schema(feed_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, _, leaf = path.rpartition("/")
    return reader.option("pathGlobFilter", leaf).parquet(parent)


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """The good lines of the published airport list, read from its text file, in the declared schema."""
    lines = parse_airport_lines(spark.read.text(path).withColumnRenamed("value", "line"))
    return lines.where("NOT is_bad").select(*feed_schema("airports").names)
