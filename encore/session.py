"""Session settings and a shared workspace for lineage cuts and job outputs.

Iterative and multi-pass jobs cut their lineage with reliable checkpoints, so
a lost executor never forces a recomputation from the raw scan.  The
checkpoint folder is the one the cluster names in ``spark.checkpoint.dir``;
job outputs that need a folder of their own (a written CSV, stored factors,
a streaming checkpoint) go in fresh subfolders of that same shared location.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# coalesces partitions at runtime, skew splitting handles hot users and
# tracks, and UTC keeps hour windows stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Applications whose executors have this package.
_shared: set[str] = set()
# Folders that write_and_read made, by the table that reads them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str | None = None, app_name: str = "encore",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the running context first (set by ``setCheckpointDir``), then
    from the ``spark.checkpoint.dir`` setting.  A local-mode session with
    neither gets a private temporary folder; a cluster session with neither
    raises, because a machine-local folder would break there.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return jsc.sc().getCheckpointDir().get()
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with: a private
        # temporary folder is the shared folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="encore-checkpoint-"))
        return jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a folder every "
        "executor can reach (for example on HDFS or object storage).")


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, for Python tasks that import it.

    Nothing happens if the package was itself loaded from an archive: then
    it came with the job's own files.
    """
    context, package = spark.sparkContext, Path(__file__).parent
    if package.is_dir() and context.applicationId not in _shared:
        archive = os.path.join(tempfile.mkdtemp(prefix=f"{package.name}-package-"), package.name)
        context.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))
        _shared.add(context.applicationId)


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh, unique subfolder of the checkpoint root for one job output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/encore-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a result must stay identical when read more than once (for
    example numbering that depends on sampled range boundaries) and between
    the half-steps of iterative fitting.
    """
    checkpoint_root(df.sparkSession)
    # Persisted first: the reliable checkpoint writes from the cache instead
    # of computing the plan a second time.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the checkpoint root and read it back.

    A lineage cut like ``materialize`` in one job: the plan is computed and
    written once, and the result reads from those files with the known
    schema (no inference pass).
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[stored] = path
    return stored


def release(*stored: DataFrame) -> None:
    """Delete the files behind tables that ``write_and_read`` returned.

    For iterated tables that later steps have replaced: nothing may read them
    any more.  Other tables are left alone.
    """
    for table in stored:
        if path := _written.pop(table, None):
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
