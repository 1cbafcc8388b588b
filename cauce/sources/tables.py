"""Loading the feed tables by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def fingerprint(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Path, size, number of files and last change of a table: what tells its states apart."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"{name}.parquet"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(path)
    return [path.toString(), str(size.getLength()), str(size.getFileCount()), str(fs.getFileStatus(path).getModificationTime())]


def outage_raw(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "outage_raw")


def extract_runs(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "extract_runs")


def place_requests(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "place_requests")


def chat_messages(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "chat_messages")


def model_extractions(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "model_extractions")
