"""Spark session defaults for the jobs in this package.

The jobs assume wall-clock timestamps (``timestamp_ntz``) and UTC for every
conversion between dates and times, so the session zone is pinned to UTC.
Everything else is left to the cluster: on a real cluster, shuffle partition
counts and memory come from the cluster's own configuration, and adaptive query
execution sizes shuffles at run time.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on.  Adaptive execution coalesces small shuffle
#: partitions, splits skewed join partitions and turns joins into broadcasts
#: when a side turns out small at run time.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Wide projections (typing 29 landed text columns) generate Java methods
    # that the JIT refuses to compile above 8000 bytecodes; past that size,
    # per-operator code generation is faster than one interpreted huge method.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None,
    app_name: str = "parcelmart",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    ``master`` and ``shuffle_partitions`` are only meant for local runs; leave
    them ``None`` when submitting to a cluster.  The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only when that setting
    is missing (local runs, tests) is ``fallback`` installed in its place.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not fallback:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback.rstrip("/")


def scratch_path(spark: SparkSession, name: str, fallback: str | None = None) -> str:
    """A fresh, unique folder below the checkpoint root for one run's output.

    When the session names no checkpoint folder and no ``fallback`` is given,
    :func:`default_checkpoint_root` chooses one.
    """
    if fallback is None and not _configured_checkpoint(spark):
        fallback = default_checkpoint_root(spark)
    root = checkpoint_root(spark, fallback)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def default_checkpoint_root(spark: SparkSession) -> str:
    """A new folder for a session without ``spark.checkpoint.dir``.

    A local session gets a local folder.  On a cluster it lies on Hadoop's
    default file system, which all executors share; if that is the machine's
    own disk, the setting is required.
    """
    sc = spark.sparkContext
    if re.match(r"local(\[|\Z)", sc.master):
        return tempfile.mkdtemp(prefix="parcelmart-checkpoints-")
    home = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration()).getHomeDirectory()
    if home.toUri().getScheme() == "file":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{home}/parcelmart-checkpoints-{uuid.uuid4().hex[:12]}"


def _configured_checkpoint(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``'s context.

    Python UDFs refer to library classes by module name, so the workers must be
    able to import the package.  A zip of it is added with ``addPyFile`` once
    per context (clusters that install the package on every node do not need it).
    """
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    shared = _configured_checkpoint(spark)
    if shared and "://" not in shared:
        out_dir = os.path.join(shared, f"parcelmart-pkg-{app}")
        os.makedirs(out_dir, exist_ok=True)
    else:
        out_dir = tempfile.mkdtemp(prefix="parcelmart-pkg-")
    archive = shutil.make_archive(
        os.path.join(out_dir, "parcelmart"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir)
    )
    if shared and "://" in shared:
        # A remote checkpoint folder (HDFS, object store): executors fetch the
        # archive from there rather than from the driver's disk.
        jvm = sc._jvm
        target = jvm.org.apache.hadoop.fs.Path(f"{shared.rstrip('/')}/parcelmart-pkg-{app}/parcelmart.zip")
        fs = target.getFileSystem(sc._jsc.hadoopConfiguration())
        fs.copyFromLocalFile(False, True, jvm.org.apache.hadoop.fs.Path(archive), target)
        archive = target.toString()
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def reliable_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes below the shared checkpoint folder.

    Uses ``spark.checkpoint.dir``; a session without one gets the
    folder that :func:`default_checkpoint_root` chooses.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured_checkpoint(spark)
    if configured:
        root = configured.rstrip("/")
    else:
        root = checkpoint_root(spark, default_checkpoint_root(spark))
    sc.setCheckpointDir(root)
    return root
