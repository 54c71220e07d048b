"""Session conventions: UTC calendar logic and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_FALLBACK_CONF = "spark.tessera.localWorkDir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every calendar rule in this library (months, date keys, January) is
    defined on UTC instants; the Central-time shift is explicit.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing on a local session (tests, a laptop), a new
    temporary folder is used for the rest of the session; on a cluster a
    missing setting is an error, since a machine-local folder is not shared.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_FALLBACK_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.conf.set(LOCAL_FALLBACK_CONF, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/rdd")


def work_folder(spark: SparkSession, label: str) -> str:
    """A new folder path under the shared root for one job's files."""
    return f"{shared_root(spark)}/tessera/{label}-{uuid.uuid4().hex[:8]}"


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n``, then restore it.

    A stateful streaming query fixes its number of state partitions when it
    first starts (the value is kept in its checkpoint), so this is applied
    around query start only.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` under the shared root and read it back, so that later steps start from files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
