"""Session construction and the shared work folder used by jobs that store
tables, models and streaming checkpoints."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lakeworks",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: UTC
    session time, AQE with skew-join splitting and dynamic partition overwrite."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, models and checkpoints.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint directory
    already set on the context).  Only when neither is set, as in a local test
    session with a local master, a fresh private folder is created and installed as the
    checkpoint directory."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="lakeworks-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


#: For every open ``passing_storage``, the folders handed out since.
_passing: list[list[str]] = []


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    folder = f"{work_root(spark)}/lakeworks/{name}-{uuid.uuid4().hex[:12]}"
    for made in _passing:
        made.append(folder)
    return folder


@contextmanager
def passing_storage(spark: SparkSession) -> Iterator[None]:
    """For one of many steps whose result is already fetched: afterwards, removes
    the folders that ``job_dir`` handed out meanwhile and frees shuffle files."""
    made: list[str] = []
    _passing.append(made)
    try:
        yield
    finally:
        _passing[:] = [other for other in _passing if other is not made]
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        for folder in made:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
        free_shuffles(spark.sparkContext)


def free_shuffles(sc: SparkContext) -> None:
    """Free the files of shuffles that nothing refers to any more: Spark
    deletes them when their plan is collected as garbage."""
    gc.collect()
    sc._jvm.System.gc()


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir.rstrip("/"), f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def newest_complete(spark: SparkSession, path: str) -> str | None:
    """The last subfolder of ``path``, by name, whose write has finished."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().toString() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return next((n for n in sorted(names, reverse=True) if path_exists(spark, f"{n}/_SUCCESS")), None)


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in executor Python workers (as
    ``--py-files`` would), once per context.  Needed only by operators that
    run Python inside tasks; on a cluster where the package is installed on
    every node it is harmless."""
    import importlib.util
    import shutil

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if getattr(sc, "_lakeworks_shipped", False):
        return
    pkg_dir = os.path.dirname(importlib.util.find_spec("lakeworks").origin)
    staging = tempfile.mkdtemp(prefix="lakeworks-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "lakeworks"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="lakeworks")
    sc.addPyFile(archive)
    sc._lakeworks_shipped = True


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files under ``paths`` (names, sizes and
    modification times), so a stored derived table is rebuilt when any
    input changes."""
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1()
    for p in sorted(paths):
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            h.update(f"{p}:missing".encode())
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            h.update(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}".encode())
    return h.hexdigest()[:16]


def code_fingerprint() -> str:
    """A short digest of this package's source, so derived tables written by
    another version of the code are never reused."""
    import hashlib

    root = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(folder, f), "rb") as fh:
                    h.update(f.encode() + fh.read())
    return h.hexdigest()[:8]


def stored_table(spark: SparkSession, name: str, inputs: list[str], build) -> "DataFrame":
    """Read the derived table ``name`` built from ``inputs``, building and
    writing it first when no table exists for the current inputs and code.
    Later jobs then read a compact table instead of recomputing the
    derivation."""
    key = f"{input_fingerprint(spark, inputs)}-{code_fingerprint()}"
    path = f"{work_root(spark)}/lakeworks/tables/{name}-{key}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
