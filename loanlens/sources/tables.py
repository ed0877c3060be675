"""Typed access to the raw tables of one source folder.

A folder holds one Parquet file or directory per table, named ``<table>.parquet``.
Each table is read with its declared schema, so column pruning and filter
pushdown reach the Parquet scan and no type is inferred from the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import OTHER_BOOKS, SCHEMAS

READABLE = SCHEMAS | OTHER_BOOKS


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(READABLE[name]).parquet(table_path(source_dir, name))


class Tables:
    """Lazily read raw tables of one folder; each attribute is a DataFrame."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in READABLE:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]
