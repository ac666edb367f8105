"""Session set-up and shared-storage locations.

Jobs read the session's settings rather than assuming a machine: scratch data and lineage cuts go
below ``spark.checkpoint.dir``, the folder the cluster shares between executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins at run time, splits skewed
# join partitions and merges small shuffle partitions; the session time zone is pinned so
# TIMESTAMP_NTZ arithmetic never depends on the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

# GBK is not among the charsets Spark accepts by default; the legacy switch enables every JDK
# charset, and the coding-error switch turns undecodable bytes into U+FFFD instead of failing.
# Plans are lazy, so both stay set for the life of the session.
CHARSET_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def build_session(app_name: str = "millrace", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **CHARSET_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow GBK and other JDK charsets in ``decode``/``encode`` for this session."""
    for key, value in CHARSET_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Raises when neither is set: executors on different machines can only share state through a
    folder the cluster names, never through a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for "
                           "checkpoints and intermediate tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/millrace/{purpose}-{uuid.uuid4().hex}"
