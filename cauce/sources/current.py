"""The current outage table, stored and kept up to date run by run.

The table lies in buckets of records by ``objectid``. Merging runs writes only the records
that they change, as small files per bucket; readers lay these over the buckets. Once there
are several such sets, the buckets that they touch are written anew. A commit log names the
folders in force, so a merge that fails leaves the table as it was.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cauce.operators import merge
from cauce.operators.clean import CLEAN_COLUMNS, clean_columns
from cauce.sources import commits

#: Sets of changes after which the buckets that they touch are written anew.
MOST_CHANGE_SETS = 8
#: What decides which version of a record is newer.
_RANK = ("fetched_at", "run_id")


def merge_runs(raw: DataFrame, runs: DataFrame, root: str, as_of=None, buckets: int | None = None) -> int:
    """Merge every usable run, fetched by ``as_of`` if given, that the table at ``root`` does
    not hold yet. Returns how many runs were added.

    Runs add and update records and never delete them. A version only replaces an older one,
    so runs may be merged in any order, and one merged twice changes nothing. ``buckets`` is
    fixed by the first merge; by default it follows the number of splits of the raw rows.
    """
    spark = raw.sparkSession
    number, entry = commits.latest(spark, root)
    known = set(entry.get("runs", []))
    added = sorted({r[0] for r in merge.eligible_runs(runs, as_of).select("run_id").collect()} - known)  # a number per export
    if not added and number:
        return 0
    buckets = entry.get("buckets") or buckets or max(raw.sparkSession.sparkContext.defaultParallelism, raw.rdd.getNumPartitions())
    new = runs.join(spark.createDataFrame([(r,) for r in added], "run_id long"), "run_id", "left_semi")
    newest = merge.latest_versions(raw, new, as_of)
    if number:
        stored = read_table(spark, root).select("objectid", F.struct(*_RANK).alias("_stored"))
        newest = newest.join(stored, "objectid", "left").where(
            F.col("_stored").isNull() | (F.struct(*_RANK) > F.col("_stored"))).drop("_stored")
    # Dealt into buckets before shapes are repaired, so that this work is spread too.
    dealt = newest.withColumn("bucket", F.pmod(F.xxhash64("objectid"), F.lit(buckets)).cast("int")).repartition(buckets, "bucket")
    folder, schema = _write(clean_columns(dealt, keep=["fetched_at", "bucket"]), root)
    entry = {"buckets": buckets, "runs": sorted(known | set(added)), "schema": entry.get("schema", schema),
             "base": entry.get("base", [[folder, None]]), "changes": entry.get("changes", []) + ([folder] if number else [])}
    number = commits.commit(spark, root, number, entry)
    if len(entry["changes"]) >= MOST_CHANGE_SETS:
        compact(spark, root)
    return len(added)


def _write(table: DataFrame, root: str) -> tuple[str, dict]:
    folder = f"data-{uuid.uuid4().hex}"
    table.write.partitionBy("bucket").parquet(os.path.join(root, folder))
    return folder, table.schema.jsonValue()


def _read(spark: SparkSession, root: str, folder: str, entry: dict) -> DataFrame:
    return spark.read.schema(StructType.fromJson(entry["schema"])).parquet(os.path.join(root, folder))


def _stored(spark: SparkSession, root: str, entry: dict) -> DataFrame:
    table = None
    for folder, buckets in entry["base"]:
        part = _read(spark, root, folder, entry)
        part = part if buckets is None else part.where(F.col("bucket").isin(buckets))
        table = part if table is None else table.unionByName(part)
    if not entry["changes"]:
        return table
    sets = [_read(spark, root, folder, entry).withColumn("_set", F.lit(k)) for k, folder in enumerate(entry["changes"])]
    changes = sets[0]
    for more in sets[1:]:
        changes = changes.unionByName(more)
    last = changes.groupBy("objectid").agg(F.max("_set").alias("_set"))
    changed = changes.join(last, ["objectid", "_set"]).select(*table.columns)
    return table.join(last.select("objectid"), "objectid", "left_anti").select(*table.columns).unionByName(changed)


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored table: the cleaned columns and ``fetched_at``, when the record's run was
    taken. Filters on columns reach the files."""
    number, entry = commits.latest(spark, root)
    if not number:
        raise FileNotFoundError(f"no outage table under {root}")
    return _stored(spark, root, entry).select(*CLEAN_COLUMNS, "fetched_at")


def compact(spark: SparkSession, root: str) -> None:
    """Write the buckets that changes touch anew, with the changes in them. Folders that no
    entry of the log names any more stay until someone removes them."""
    number, entry = commits.latest(spark, root)
    if not entry.get("changes"):
        return
    touched = sorted({r[0] for folder in entry["changes"]
                      for r in _read(spark, root, folder, entry).select("bucket").distinct().collect()})
    table = _stored(spark, root, entry).where(F.col("bucket").isin(touched))
    folder, _ = _write(table.repartition(max(len(touched), 1), "bucket"), root)
    kept = [[old, sorted(set(range(entry["buckets"]) if held is None else held) - set(touched))] for old, held in entry["base"]]
    base = [[old, held] for old, held in kept if held] + [[folder, touched]]
    commits.commit(spark, root, number, entry | {"base": base, "changes": []})
