"""Reading the input tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUTS = ("landed_files", "source_registry", "bracket_spec", "industry_rules", "run_events")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one dataset folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUTS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
