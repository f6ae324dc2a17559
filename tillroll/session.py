"""Spark session settings that the warehouse jobs rely on.

The jobs need three things from a session: UTC as the session time zone (so
``timestamp_ntz`` values convert to ``timestamp`` without shifting, which the
streaming watermarks need), ANSI mode (overflow raises instead of wrapping) and
adaptive query execution (runtime broadcast decisions, partition coalescing and
skew-join splitting for the hot product and the web store).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings applied by :func:`build_session`; a cluster deployment sets the same
#: keys in its own configuration.
WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
}


def build_session(app_name: str = "tillroll", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in WAREHOUSE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session; a cluster names a shared
    folder there. Only when it is unset is ``fallback`` installed (tests pass a
    scratch folder). Raises when neither is available, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None) or _FALLBACKS.get(sc.applicationId)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    sc.setCheckpointDir(fallback)
    _FALLBACKS[sc.applicationId] = fallback
    return fallback.rstrip("/")


_FALLBACKS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: ``spark.checkpoint.dir``.

    In local mode, where a session often has no checkpoint folder, a fresh
    temporary folder is installed; on a cluster the setting is required.
    """
    fallback = None
    if spark.sparkContext.master.startswith("local"):
        import tempfile
        fallback = tempfile.mkdtemp(prefix="tillroll-work-")
    root = _FALLBACKS.get(spark.sparkContext.applicationId)
    return root.rstrip("/") if root else checkpoint_root(spark, fallback)
