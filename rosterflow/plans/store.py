"""Versioned snapshots of tables in the cluster's shared folder.

Jobs that change tables never modify files in place. Each run writes the
changed tables of a version under a fresh attempt folder,
``<root>/<table>/version=<v>/attempt=<a>/``, and then a commit record naming
that attempt, ``<root>/_commits/version=<v>/attempt=<a>/``. Readers take the
newest committed version, so they switch over only after every table of a
version is complete, and several tables change together. Nothing is ever
overwritten or deleted: an interrupted attempt is simply never committed, and
a version that is already committed is returned as it is, so rerunning a job
on the same inputs yields the same snapshot. A version label is derived from
the job and its inputs. There is one writer per store.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.session import shared_dir

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
])


class SnapshotStore:
    """Versioned table folders with all-or-nothing publication of a version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempts: dict[str, str] = {}
        self._lock = threading.Lock()
        self._known: dict[str, tuple[str, list[str]]] | None = None

    @classmethod
    def for_session(cls, spark: SparkSession, name: str = "rosterflow") -> "SnapshotStore":
        """A store under the session's shared checkpoint folder."""
        return cls(spark, f"{shared_dir(spark)}/{name}")

    # Writing ------------------------------------------------------------
    def attempt(self, version: str) -> str:
        """This run's attempt id for a version (created on first use)."""
        with self._lock:
            if version not in self._attempts:
                self._attempts[version] = uuid.uuid4().hex[:16]
            return self._attempts[version]

    def attempt_path(self, table: str, version: str, attempt: str) -> str:
        return f"{self.root}/{table}/version={version}/attempt={attempt}"

    def write_table(self, version: str, name: str, df: DataFrame, partition_by=None) -> DataFrame:
        """Writes one table of a version (not yet visible to readers) and reads it back.

        Reading back cuts the lineage: later steps start from the written rows.
        """
        path = self.attempt_path(name, version, self.attempt(version))
        writer = df.write.option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def write_tables(self, version: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Writes independent tables of a version concurrently (one Spark job each)."""
        if len(tables) <= 1:
            return {n: self.write_table(version, n, df) for n, df in tables.items()}
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            futures = {n: pool.submit(self.write_table, version, n, df) for n, df in tables.items()}
            return {n: f.result() for n, f in futures.items()}

    def commit(self, version: str, tables) -> None:
        """Makes a version visible: written after all of its tables."""
        attempt = self.attempt(version)
        record = self.spark.range(1).select(
            F.lit(version).alias("version"), F.lit(attempt).alias("attempt"),
            F.array(*[F.lit(t) for t in sorted(tables)]).alias("tables"))
        record.coalesce(1).write.json(f"{self.root}/_commits/version={version}/attempt={attempt}")
        known = self._committed()
        known.setdefault(version, (attempt, sorted(tables)))

    def write_version(self, version: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Writes every table of a version, then commits it. Returns the written tables."""
        out = self.write_tables(version, tables)
        self.commit(version, list(tables))
        return out

    # Reading ------------------------------------------------------------
    def committed_versions(self) -> DataFrame:
        """Committed versions with their attempt and the tables each holds."""
        return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits/*/*")

    def _committed(self) -> dict[str, tuple[str, list[str]]]:
        """Committed versions: read from the commit records once, then kept current by
        this store's own commits (there is one writer per store)."""
        if self._known is not None:
            return self._known
        try:
            rows = self.committed_versions().collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []  # nothing committed yet
        out = {}
        for r in sorted(rows, key=lambda r: r["attempt"]):
            out.setdefault(r["version"], (r["attempt"], list(r["tables"])))
        self._known = out
        return out

    def is_committed(self, version: str) -> bool:
        return version in self._committed()

    def versions(self) -> list[str]:
        """Committed version labels, oldest first."""
        return sorted(self._committed())

    def read(self, table: str, version: str) -> DataFrame:
        """One table of a version: the committed attempt, else this run's own attempt."""
        committed = self._committed().get(version)
        attempt = committed[0] if committed else self._attempts.get(version)
        if attempt is None:
            raise FileNotFoundError(f"{table} has no version {version}")
        return self.spark.read.parquet(self.attempt_path(table, version, attempt))

    def latest_version(self, table: str) -> str | None:
        """Newest committed version holding ``table``."""
        holding = [v for v, (_, tables) in self._committed().items() if table in tables]
        return max(holding) if holding else None


def input_state(spark: SparkSession, tables_dir: str | list[str]) -> str:
    """A digest of the names, sizes and times of all files below a folder, or several; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables_dir)
    state = files.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(F.count("h"), F.bit_xor("h"), F.sum(F.col("h").cast("decimal(38,0)")))
    return ",".join(map(str, state.first()))


def version_label(job: str, now, spark: SparkSession, tables_dir: str) -> str:
    """Version label of a job run: its clock, name and a digest of its inputs.

    Labels sort by time. The same job gets the same label until a file of its
    folder of tables is added, removed or replaced.
    """
    inputs = (tables_dir, input_state(spark, tables_dir))
    stamp = now.strftime("%Y%m%dT%H%M%S%fZ") if hasattr(now, "strftime") else str(now)
    digest = hashlib.sha1("\x1f".join(inputs).encode("utf-8")).hexdigest()[:10]
    return f"{stamp}-{job}-{digest}"
