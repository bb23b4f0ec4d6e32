"""Writing many text documents, each as a file of its own."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters that Spark writes as %XX in the names of partition folders, and its name for an empty value.
ESCAPED = re.compile(r"[\x00-\x1f\"#%'*/:=?\\\x7f{\[\]^]")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_documents(lines: DataFrame, key: str, folder: str) -> None:
    """Writes the lines (column ``value``) of each ``key`` as one text file, in a folder ``<key>=<its value>``.

    A key's lines stand together and in order in one partition. On a mounted
    file system the tasks create the files themselves: Spark's writer starts
    several processes there for each file, to set permissions. Elsewhere Spark's
    writer is used. Both name the folders alike.
    """
    sc = lines.sparkSession.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if files.getUri().getScheme() != "file":
        lines.write.partitionBy(key).text(folder)
        return
    mounted = files.makeQualified(path).toUri().getPath()
    os.makedirs(mounted)
    lines.select(F.col(key).alias("key"), F.col("value").cast("binary").alias("value")).mapInPandas(
        _file_writer(mounted, key), "documents long").agg(F.sum("documents")).collect()


def _file_writer(folder: str, key: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = (line for batch in batches for line in zip(batch["key"], batch["value"]))
        written = 0
        for value, document in groupby(lines, itemgetter(0)):
            name = ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", value or "") or NO_VALUE
            place = f"{folder}/{key}={name}"
            os.makedirs(place, exist_ok=True)
            # Hidden until it is whole; a task that runs again puts the same file in its place.
            part = f"{place}/_part-{TaskContext.get().taskAttemptId()}"
            with open(part, "wb") as file:
                file.writelines(text + b"\n" for _, text in document)
            os.replace(part, f"{place}/part-00000.txt")
            written += 1
        yield pd.DataFrame({"documents": [written]})

    return write
