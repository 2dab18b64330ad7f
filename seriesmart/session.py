"""Spark session defaults and shared storage locations.

Jobs never invent machine-local folders: intermediate and output data live under the shared
folder the cluster names in ``spark.checkpoint.dir`` (scratch) or under the session's
warehouse (stored tables and exports). A local session, as used in tests, gets a temporary
checkpoint folder only when none is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: adaptive execution (runtime broadcast of small sides,
#: skew-join splitting, partition coalescing), UTC session time and ANSI arithmetic.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Session setting naming the folder under which stored tables and exports are written.
ROOT_CONF = "spark.seriesmart.root"
#: Session setting naming the database that holds the stored tables.
DATABASE_CONF = "spark.seriesmart.database"


def build_session(master: str | None = None, app_name: str = "seriesmart", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a temporary one only for a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seriesmart-checkpoint-"))
    return sc.getCheckpointDir()


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it back.

    Used where one derived table feeds several branches of a job: it is computed once, and
    its lineage is cut, so a lost executor does not recompute it from the raw tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df, label: str):
    """Write ``df`` as Parquet to a new folder in the shared checkpoint folder and read it back.

    Unlike a checkpoint, the stored table has a size that Spark knows when it plans a join.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder (not created)."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/seriesmart-{label}-{uuid.uuid4().hex}"


def output_root(spark: SparkSession) -> str:
    """Folder for stored tables and exports: ``spark.seriesmart.root`` or the warehouse."""
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/seriesmart"


def database(spark: SparkSession) -> str:
    return spark.conf.get(DATABASE_CONF, None) or "seriesmart"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file functions can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path
