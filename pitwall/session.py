"""Spark session defaults and the shared storage root."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: AQE re-plans joins and partition counts at
# runtime from measured sizes, timestamps stay wall-clock (no zone), and the
# Parquet reader keeps nanosecond integers as plain longs.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "pitwall", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    It is the folder named by ``spark.checkpoint.dir``.  Only when the
    session leaves it unset is another folder chosen and registered, so later
    calls in the session agree on it: a private one when driver and executors
    are one process (a laptop or a test), else one in the warehouse.  A
    warehouse on local disks can't be shared, so that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if spark.sparkContext.master.startswith("local") and not spark.sparkContext.master.startswith("local-cluster"):
            root = tempfile.mkdtemp(prefix="pitwall-")
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            if warehouse.startswith(("file:", "/")):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = f"{warehouse.rstrip('/')}/pitwall-shared"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Layout of everything the library stores under the shared root; a new
# layout gets a new namespace, so stores written by an older layout are
# never read with the new one.
STORE_LAYOUT = "v2"


def scoped_path(spark: SparkSession, kind: str, source: str) -> str:
    """A folder under the shared root that is specific to one input folder."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/pitwall-{STORE_LAYOUT}/{kind}/{digest}"
