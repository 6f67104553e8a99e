"""Session helpers: the settings the jobs rely on, and a reliable checkpoint folder."""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "versionary",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster, pass the cluster's master and leave ``shuffle_partitions`` unset so
    adaptive execution sizes the shuffles; locally a small number keeps tasks busy.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is used as given. Only a local
    session without one gets a fresh folder of its own; a cluster session without one
    is an error, because a machine-local folder does not survive losing an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so that materialised steps survive executor loss")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="versionary-checkpoint-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back, lineage cut.

    Used where a plan must be computed exactly once (sampled range bounds, row
    positions, random columns) or where later steps would otherwise recompute a long
    lineage. The folder is the session's shared checkpoint folder, so the result
    survives losing the executors that wrote it.
    """
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/versionary-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _written().append(path)
    return spark.read.parquet(path)


_local = threading.local()


def _written() -> list[str]:
    if not hasattr(_local, "paths"):
        _local.paths = []
    return _local.paths


@contextmanager
def scratch_scope(spark: SparkSession):
    """Delete, on leaving, the folders ``materialize`` wrote inside the block.

    For jobs whose result is a written table: once the table is committed, the
    intermediate copies in the checkpoint folder (about the size of the open
    dimension for a merge) are no longer read. Only folders written in this block,
    by this thread, are removed.
    """
    paths = _written()
    start = len(paths)
    try:
        yield
    finally:
        made = paths[start:]
        del paths[start:]
        for path in made:
            jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
            jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
