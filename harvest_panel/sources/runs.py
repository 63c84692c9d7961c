"""Outputs under a fixed name, renewed by every run.

Each run writes a folder of its own below the name, ``run=<time>``, and readers
take the latest. Nothing that an earlier run wrote is touched, so a reader that
has begun isn't disturbed; earlier runs stay until the folder's owner removes them.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession

RUN = "run="


def new_run(path: str) -> str:
    """A folder below ``path`` that sorts after those of all earlier runs."""
    return f"{path.rstrip('/')}/{RUN}{time.time_ns():019d}"


def latest_run(spark: SparkSession, path: str, holding: str = "") -> str:
    """The folder of the latest run below ``path`` that has files in ``holding``, or ``path`` itself where there are no runs.

    Files are listed, not read; those of a run that was stopped before it finished don't show.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()
    runs = {part for file in files if f"/{holding}" in file for part in file.split("/") if part.startswith(RUN)}
    return f"{path.rstrip('/')}/{max(runs)}" if runs else path
