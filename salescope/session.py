"""Spark session settings and the shared working folder.

Every job in this package is a lazy DataFrame plan; the settings below are
the ones those plans rely on:

* adaptive execution, so Spark picks broadcast or sort-merge joins from
  measured sizes, coalesces small shuffle partitions and splits skewed ones
  (a single customer may hold a third of a fact table);
* UTC as the session time zone, because ``loaded_at`` is a UTC instant;
* no web UI.

Jobs that store tables write them below the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never below a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

#: Settings every session running these jobs should carry.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "salescope",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    It is read from ``spark.checkpoint.dir`` or from the folder set with
    ``SparkContext.setCheckpointDir``. Jobs that store tables or stream
    progress need it; a missing setting is an error, because a folder on one
    machine would not survive the loss of that machine.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except PySparkException:  # sessions without a local SparkContext
            value = None
    if not value:
        raise RuntimeError(
            "Set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "folder every executor can reach before running jobs that store tables."
        )
    return value.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one stored table."""
    return f"{checkpoint_dir(spark)}/salescope/{name}-{uuid.uuid4().hex[:12]}"
