"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spark.rentlens.lake.dir"


def build_session(master: str = "local[*]", app: str = "rentlens", **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE is on so shuffle partition counts and skewed joins are re-planned at
    run time; the UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", conf.pop("driver_memory", "16g"))
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder is
    created and registered; on a cluster the setting is required, because a
    machine-local folder would not be visible to the executors.
    """
    jsc = spark.sparkContext._jsc
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        opt = jsc.sc().getCheckpointDir()
        if opt.isDefined():
            current = opt.get()
    if current:
        if not jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="rentlens-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the raw, staging and business layers.

    Taken from ``spark.rentlens.lake.dir``; if unset, a folder inside the
    shared checkpoint folder is used and recorded in that setting so all jobs
    of the session share one lake.
    """
    current = spark.conf.get(LAKE_CONF, None)
    if current:
        return current
    root = checkpoint_dir(spark).rstrip("/") + "/lake"
    spark.conf.set(LAKE_CONF, root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the lake for one job run."""
    return f"{lake_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file calls can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives lost executors; the folder is resolved
    (and registered with the SparkContext) first.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df, name: str = "step", compression: str = "snappy"):
    """``df`` as a Parquet table of its own in the lake folder, read back.

    Cuts the lineage as a checkpoint does, but computes every row only once and
    takes less space. Lost executors do no harm. ``zstd`` makes large tables of
    sorted numbers smaller.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
