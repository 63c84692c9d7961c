"""Quality rules judged by host: a page is kept only if its host's pages mostly pass.

Every text is measured whole. The failures of each rule are then summed by
host and turned into a rate that is drawn towards the corpus-wide rate: a
beta prior, fitted to the spread of the hosts' rates, outweighs a handful of
documents and gives way to thousands. A host whose drawn-in rate passes the
limit for any rule is rejected with all its documents.

Defined cases: null or empty text has no words and fails the length rule; a
null source belongs to no host and is judged by its own text only; repeated
rows count as often as they stand there; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvest_panel.llm.tables import stored
from harvest_panel.llm.text import (
    BYTE_CODE,
    IS_SPACE,
    Texts,
    mix,
    over_slices,
    running_hash,
    sequence_hashes,
    span_hashes,
    split_words,
    word_hashes,
)

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 0.30
MAX_SYMBOLS = 0.10
MAX_HOST_RATE = 0.5
#: Bounds of the prior's weight in documents. Where hosts differ no more than by chance, it has the most.
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 1e6

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS_TYPE = pa.struct([(name, pa.int64()) for name in COUNTS])
RULES = ("too_short", "repetitive", "symbol_heavy")

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the flags lie in each text."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of entries equal to an earlier one, and of all entries found twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = order[1:][same]
    return again, np.concatenate((again, order[:-1][same]))


def _duplicate_lines(texts: Texts, word_starts: np.ndarray) -> np.ndarray:
    breaks = np.flatnonzero(texts.data == 0x0A)
    start = np.union1d(texts.offsets[:-1], breaks + 1)
    start = start[start < len(texts.data)]
    end = np.append(start[1:], len(texts.data))
    end = end - (texts.data[end - 1] == 0x0A)
    worded = np.searchsorted(word_starts, end) > np.searchsorted(word_starts, start)
    start, end = start[worded], end[worded]
    owner = np.searchsorted(texts.offsets, start, "right") - 1
    lines = span_hashes(running_hash(BYTE_CODE[texts.data]), start, end)
    again, _ = _repeated(mix(lines + owner.astype(np.uint64)))
    return np.bincount(owner[again], minlength=len(texts))


def _repeated_words(hashes: np.ndarray, first: np.ndarray, owner: np.ndarray) -> np.ndarray:
    windows = sequence_hashes(hashes, WINDOW)
    inside = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :]) if len(windows) else np.zeros(0, int)
    _, found = _repeated(mix(windows[inside] + owner[inside].astype(np.uint64)))
    found = np.unique(inside[found])
    steps = np.zeros(len(hashes) + 1, np.int64)
    steps[found] += 1
    steps[found + WINDOW] -= 1
    return _per_text(np.cumsum(steps[:-1]) > 0, first)


def _measure(texts: Texts) -> pa.Array:
    words = split_words(texts)
    owner = words.text_index()
    letters = ~IS_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)
    columns = [
        np.diff(words.first),
        _per_text(letters, texts.offsets),
        _per_text(IS_SYMBOL[texts.data], texts.offsets),
        _duplicate_lines(texts, words.start),
        _repeated_words(word_hashes(texts, words), words.first, owner),
    ]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], fields=list(COUNTS_TYPE))


def _measure_all(text: pa.Array) -> pa.Array:
    return over_slices(text, _measure, COUNTS_TYPE)


def text_counts(text: Column | str) -> Column:
    """Word, symbol, repeated-line and repeated-word counts of each whole text."""
    return F.arrow_udf(_measure_all, ", ".join(f"{c} long" for c in COUNTS))(text)


def host_of(source: Column) -> Column:
    """The host of an address, or the source's own name where it isn't an address."""
    host = F.regexp_extract(source, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.lower(F.when(host != "", host).otherwise(source))


def host_rates(judged: DataFrame) -> DataFrame:
    """One row per host: its document count and each rule's failure rate under the beta prior.

    The prior's mean is the corpus-wide rate. Its weight, in documents, comes
    from how far the hosts' rates spread beyond what chance alone explains.
    """
    hosts = judged.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), *[F.count_if(r).alias(r) for r in RULES]
    )
    hosts = stored(hosts, "host_failures")
    total = hosts.agg(
        F.sum("n_docs").alias("all_docs"), F.count(F.lit(1)).alias("all_hosts"), *[F.sum(r).alias(f"all_{r}") for r in RULES]
    )
    # One row: the corpus-wide sums.
    hosts = hosts.join(F.broadcast(total))
    mean = {r: F.col(f"all_{r}") / F.col("all_docs") for r in RULES}
    spread = hosts.agg(
        *[F.sum(F.col("n_docs") * F.pow(F.col(r) / F.col("n_docs") - mean[r], 2)).alias(f"spread_{r}") for r in RULES]
    )
    hosts = hosts.join(F.broadcast(spread))

    def drawn_in(r: str) -> Column:
        noise = mean[r] * (1 - mean[r])
        # Null where every host has one document, as they tell nothing about hosts.
        between = F.try_divide(F.col(f"spread_{r}") - noise * F.col("all_hosts"), F.col("all_docs") - F.col("all_hosts"))
        weight = F.when(between > 0, F.least(F.greatest(noise / between - 1, F.lit(LEAST_WEIGHT)), F.lit(MOST_WEIGHT))).otherwise(MOST_WEIGHT)
        return (F.col(r) + weight * mean[r]) / (F.col("n_docs") + weight)

    return hosts.select("host", "n_docs", *[drawn_in(r).alias(f"{r}_rate") for r in RULES])


def judge_by_host(docs: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Counts, rule failures and verdict of every document; ``docs`` has doc_id, text and source."""
    counted = docs.select("doc_id", host_of(F.col("source")).alias("host"), text_counts("text").alias("c")).select(
        "doc_id", "host", "c.*"
    )
    judged = stored(
        counted.select(
            "*",
            (F.col("n_words") < MIN_WORDS).alias("too_short"),
            (100 * F.col("n_repeat_words") > round(100 * MAX_REPEATED) * F.col("n_words")).alias("repetitive"),
            (100 * F.col("n_symbols") > round(100 * MAX_SYMBOLS) * F.col("word_chars")).alias("symbol_heavy"),
        ),
        "quality_counts",
    )
    rate = F.greatest(*[F.col(f"{r}_rate") for r in RULES])
    verdicts = stored(host_rates(judged).select("host", rate.alias("host_rate")), "host_verdicts")
    failed = F.col("too_short") | F.col("repetitive")
    return judged.join(verdicts, "host", "left").select(
        "doc_id",
        *COUNTS,
        failed.alias("base_failed"),
        (~failed & F.coalesce(F.col("host_rate") <= max_rate, F.lit(True))).alias("kept"),
        "host",
        "host_rate",
    )
