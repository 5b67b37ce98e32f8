"""Session settings and the shared folder where jobs write their tables.

Jobs that materialise tables write them under the folder the cluster names in
``spark.checkpoint.dir``. Writing there (rather than to a machine-local
folder) keeps the tables readable from every executor and lets a long lineage
be cut by re-reading what was written.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC session time and adaptive execution.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Thread-count variables of the BLAS libraries NumPy may be built with.
TASK_THREAD_VARS = ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need; time zone must be UTC.

    Also makes the package's Pandas task functions travel with the tasks,
    so executors need numpy and pandas but not this package installed, and
    gives each Python task one linear-algebra thread unless the session
    already sets a count: an executor runs one Python task per core, so
    per-task thread pools would only contend for the same cores.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    for var in TASK_THREAD_VARS:
        spark.sparkContext.environment.setdefault(var, "1")
    ship_by_value()
    return spark


def ship_by_value() -> None:
    import gridcast
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(gridcast)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir``, else the context's
    checkpoint folder). Only a local-mode session without either gets a fresh
    temporary folder, as tests do; a cluster session without one is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            path = current.rsplit("/", 1)[0]
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="gridcast-")
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job inside the shared folder."""
    base = shared_dir(spark)
    return _join(base, "gridcast", f"{job}-{uuid.uuid4().hex[:12]}")


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def join_register(big: DataFrame, register: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join telemetry-sized data to a register table (sites, chargers).

    Registers grow with the number of sites, not with telemetry volume. The
    planner broadcasts the register while its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (re-checked on the measured size
    at run time by adaptive execution), which also keeps a hot site out of a
    single shuffle partition; a larger register is shuffle-joined, with
    adaptive skew-join splitting for hot keys.
    """
    return big.join(register, on, how)


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))
