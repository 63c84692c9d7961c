"""Spark session settings and the shared working folder of the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

#: Folders made for sessions on one machine that name none, by application.
_own_roots: dict[str, str] = {}

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "harvest_panel", master: str | None = None, **settings: str) -> SparkSession:
    """A session with adaptive execution on and UTC time; extra settings override."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_SETTINGS, **settings}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``; also the checkpoint folder.

    Jobs keep stored tables, streaming checkpoints and saved models under it,
    so every executor sees them and they survive a lost executor. Where the
    setting is missing, the context's checkpoint folder serves, and a session
    on one machine without either gets a folder of its own.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or _own_roots.get(context.applicationId) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; name a folder every executor can reach")
        root = _own_roots[context.applicationId] = tempfile.mkdtemp(prefix="harvest-panel-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` with its rows written to the shared folder and its lineage cut."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/harvest_panel/{job}/{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return it read back.

    Later steps start from these files, so a lost executor costs only the
    tasks it was running, and no step computes its inputs twice.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
