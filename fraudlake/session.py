"""Session helpers: the shared working folder and recommended settings."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("fraudlake")

# Settings the jobs are designed for. AQE picks broadcast joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed ones; RocksDB
# keeps large stream state (every sequence number seen) on local disk
# instead of the executor heap. Results do not depend on the time zone; UTC
# only makes displayed times read as the data is written.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    This is ``spark.checkpoint.dir``. A local session without one gets a
    fresh folder of its own; a cluster session without one is an error,
    because a machine-local folder is not visible to the executors.
    """
    value = _conf(spark, "spark.checkpoint.dir")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if value:
        if not current:
            # DataFrame.checkpoint() reads the context's folder, not the setting
            spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    if current:
        return current.rstrip("/")
    master = _conf(spark, "spark.master") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    folder = tempfile.mkdtemp(prefix="fraudlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/fraudlake/{name}-{uuid.uuid4().hex[:12]}"
