"""Reading the Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rosterflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table under a folder of Parquet tables."""
    single = os.path.join(tables_dir, f"{name}.parquet")
    return single


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one table with its declared schema.

    Column selection and filters applied later are pushed into the Parquet
    scan by the optimizer, so callers never need to project here.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def table_scan(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    """Reads a table whole, or projected to ``columns``."""
    df = read_table(spark, tables_dir, name)
    return df.select(*columns) if columns else df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).roster``.

    ``published`` names tables to take instead of the folder's, such as those
    that an earlier job of a chain has written.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, published: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.published = published or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.__dict__.get("published", {}):
            return self.published[name]
        if name in schemas.TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
