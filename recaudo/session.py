"""Session settings and shared working folders.

``build_session`` gives a session tuned for these jobs: adaptive query
execution (runtime coalescing, skew-join splitting and size-checked
broadcast of small join sides), UTC session time and the UI off.

``work_path`` hands out a fresh folder for intermediate tables, streaming
checkpoints and exports. It lives under the shared folder named by
``spark.checkpoint.dir`` so every executor can reach it and lost executors
can be recovered from it. Only a local session may leave that setting out; it
gets a private temporary folder. On a cluster each machine would write to a
folder of its own, so there the setting is required.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "recaudo",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings these jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    ``spark.checkpoint.dir`` when the cluster sets it, else the folder
    already registered with the SparkContext. Where neither exists, a session
    on this machine alone gets a private temporary folder, any other raises
    ``ValueError``.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="recaudo-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


# Working folders handed out by this process, so a finished job can remove
# exactly the intermediate tables it wrote and nothing else.
_CREATED: list[str] = []


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    path = f"{root}{sep}{name}-{uuid.uuid4().hex[:12]}"
    _CREATED.append(path)
    return path


def remove_work_paths(spark: SparkSession) -> None:
    """Delete the working folders this process created with ``work_path``.

    For the end of a job, once nothing will read its intermediate tables
    again; results written to caller-given locations are not touched.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    while _CREATED:
        path = jvm.org.apache.hadoop.fs.Path(_CREATED.pop())
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage before a result is reused by several jobs (statistics,
    model fit, scoring): later jobs read the written table instead of
    recomputing it, and a lost executor costs a re-read, not a recompute.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
