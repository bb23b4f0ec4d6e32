"""Session settings the jobs rely on, and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings recommended for running the jobs: adaptive execution re-plans joins
# from measured sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "rosterflow",
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    b = SparkSession.builder.master(master).appName(app).config(
        "spark.sql.shuffle.partitions", str(shuffle_partitions)
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and stream checkpoints.

    It is the folder in ``spark.checkpoint.dir``, the same for every
    application, so that one finds what another has written. On a cluster it
    must be set to shared storage. Only a local-mode session without
    one gets a fresh folder of its own, set as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    path = tempfile.mkdtemp(prefix="rosterflow-")
    sc.setCheckpointDir(path)
    return (sc.getCheckpointDir() or path).rstrip("/")


def write_once(df: DataFrame) -> DataFrame:
    """Writes ``df`` as a table in the shared folder and reads it back.

    Steps that read it more than once see the same rows, whatever happens to
    caches or executors. Each call writes a new folder.
    """
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
