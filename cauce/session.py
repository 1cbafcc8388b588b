"""Session helpers: shipping the package to Python workers and the work folder."""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``cauce`` importable in Python workers (once per SparkContext).

    UDF closures reference this package, so executors need it on their path.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="cauce-pkg-")
        path = os.path.join(out_dir, "cauce.zip")
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(root, f)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(path)
        _SHIPPED.add(key)


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the cluster's shared checkpoint directory for one job.

    The shared location is read from ``spark.checkpoint.dir``. Only a local-mode
    session without that setting gets a fresh temporary folder (as in tests).
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            base = jdir.get()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        base = tempfile.mkdtemp(prefix="cauce-work-")
        spark.sparkContext.setCheckpointDir(base)
    path = base.rstrip("/") + "/" + name
    return path


def materialize(df):
    """Reliable checkpoint into ``spark.checkpoint.dir`` so that several actions
    over one intermediate table compute it once and survive executor loss."""
    work_dir(df.sparkSession, "checkpoints")
    return df.checkpoint(eager=True)


def spread(df):
    """Round-robin a freshly scanned frame that yields fewer partitions than the
    cluster has cores, before per-row Python work. Meant for scans, whose split
    count is known without running anything; inputs that are already split (any
    large input) pass through without a shuffle."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint directory.

    Jobs that keep state across restarts take their folder as an argument; a
    packaged run that is given none starts from a fresh one, so it never picks up
    another run's checkpoint or output."""
    import uuid

    return work_dir(spark, f"{name}/{uuid.uuid4().hex}")
