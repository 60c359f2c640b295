"""Helpers shared by the jobs: table locations and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.functions.times import use_utc
from tickbars.storage import new_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as Parquet under ``folder``; pins the session zone to UTC."""
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a job's output under the session's shared folder."""
    return new_folder(spark, name)
