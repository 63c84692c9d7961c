"""The corpus jobs with their own settings: plans, host verdicts, mixing targets and how work is spread. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from harvest_panel.llm import archives, jobs
from harvest_panel.llm.tables import BATCH_BYTES, DEFAULT_BATCH_BYTES, TEXT_BATCH_BYTES, bound_text_batches


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def test_packing_encodes_each_text_once(spark, sf001, capsys):
    jobs.packed_tokens_job(spark, sf001).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def host_rates(failures: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Host rates by a beta prior, from (documents, failures) of each host."""
    docs, hosts = sum(n for n, _ in failures.values()), len(failures)
    mean = sum(k for _, k in failures.values()) / docs
    noise = mean * (1 - mean)
    spread = sum(n * (k / n - mean) ** 2 for n, k in failures.values())
    between = (spread - noise * hosts) / (docs - hosts) if docs > hosts else 0
    weight = min(max(noise / between - 1, 1), 1e6) if between > 0 else 1e6
    return {h: (k + weight * mean) / (n + weight) for h, (n, k) in failures.items()}


def test_archive_reads_are_spread_by_their_number(spark):
    def tasks(n: int) -> int:
        return archives._spread(spark.range(n), 16).rdd.getNumPartitions()

    assert [tasks(n) for n in (0, 3, 100, 1600)] == [1, 3, spark.sparkContext.defaultParallelism, 100]


def test_text_batches_are_bounded_where_the_session_says_nothing(spark):
    for before, after in ((DEFAULT_BATCH_BYTES, TEXT_BATCH_BYTES), ("1000b", "1000b"), (DEFAULT_BATCH_BYTES, TEXT_BATCH_BYTES)):
        spark.conf.set(BATCH_BYTES, before)
        bound_text_batches(spark)
        assert spark.conf.get(BATCH_BYTES) == after
