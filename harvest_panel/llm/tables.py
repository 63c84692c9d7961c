"""Text tables: their batches on the way to Python, and intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from harvest_panel.session import stored

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES, TEXT_BATCH_BYTES = "67108864b", "4194304b"


def bound_text_batches(spark: SparkSession) -> None:
    """Let batches of rows end at 4 MB, unless the session has a setting of its own.

    By default a batch of long texts grows to 64 MB, and several copies of it
    stand in memory at once.
    """
    if spark.conf.get(BATCH_BYTES) == DEFAULT_BATCH_BYTES:
        spark.conf.set(BATCH_BYTES, TEXT_BATCH_BYTES)


__all__ = ["bound_text_batches", "stored"]
