"""Remove every passage of a given length that stands anywhere else in the corpus, exactly.

A window is a run of ``length`` bytes. Each window names an anchor: of its
short runs of ``CORE`` bytes the one with the smallest hash, the first if there
are several. Equal windows name equal anchors, so only texts around equal
anchors need to be compared. Neighbouring windows with one anchor make a
stretch, and a text falls into stretches without a gap.

- Anchors are counted over all texts; those found once settle their windows.
- Where all stretches around an anchor are equal, all their windows repeat.
- The others are sorted, each different one once. Around an anchor, texts part
  only at a few places. Cut there, a stretch is a short sequence of blocks, and
  a suffix array of all sequences, built by linear grouping, has next to each
  suffix the one that agrees with it longest: it tells which windows repeat.
- An anchor with more than ``CROWD`` different stretches, such as the edge of a
  notice found in a third of all texts, isn't given to one task. Its windows
  are halved instead, and dealt again by the longer run that each half has in
  common, until every part is found once or all parts are equal.

Texts are joined to what was found by a hash of their content, so equal
texts are treated once and need no id.

Defined cases: null text has no bytes, shorter texts than a window keep all;
of equal texts none is spared; equal rows count as often as they stand there;
an empty table gives an empty result; all columns are kept, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvest_panel.llm.blocks import whole_groups
from harvest_panel.llm.suffix_order import suffix_order
from harvest_panel.llm.tables import stored
from harvest_panel.llm.text import BYTE_CODE, Texts, mix, running_hash, span_hashes, spread, text_slices

LENGTH = 200
CORE = 64
CROWD = 4096
BLOCK_STRETCHES = 1 << 13
WINDOWS_AT_ONCE = 1 << 18
PLACE_BITS = np.uint64(20)

PLACES_DDL = "text long, n_bytes long, at int, size int, shift int, anchor long, stretch long"
FOUND_DDL = "anchor long, stretch long, start int, end int"


def first_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbouring hashes stands, the first of equal ones."""
    out = [np.zeros(0, np.int64)]
    for a in range(0, len(hashes) - width + 1, WINDOWS_AT_ONCE):
        own = hashes[a : a + WINDOWS_AT_ONCE + width - 1]
        low = (own >> PLACE_BITS << PLACE_BITS) | np.arange(len(own), dtype=np.uint64)
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            low = np.minimum(low[:-step], low[step:])
            covered += step
        out.append((low & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64) + a)
    return np.concatenate(out)


def stretches(texts: Texts, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Text, begin, end, anchor's place, anchor and content hash of each stretch."""
    n = len(texts.data)
    if n < length:
        return (np.zeros(0, np.int64),) * 6
    sums = running_hash(BYTE_CODE[texts.data])
    cores = span_hashes(sums, slice(0, n - CORE + 1), slice(CORE, n + 1))
    anchor = first_minima(cores, length - CORE + 1)
    whole = np.ones(len(anchor), bool)
    for text_end in texts.offsets[1:].tolist():
        whole[max(0, text_end - length + 1) : text_end] = False
    new = np.append(True, anchor[1:] != anchor[:-1])
    new[1:] |= ~whole[:-1]
    begin = np.flatnonzero(new & whole)
    last = np.append(new[1:] | ~whole[1:], True)
    end = np.flatnonzero(last & whole) + length
    place = anchor[begin]
    return np.searchsorted(texts.offsets, begin, "right") - 1, begin, end, place, cores[place], span_hashes(sums, begin, end)


def _places(length: int):
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column("content")):
                owner, begin, end, place, anchor, stretch = stretches(texts, length)
                rows = pa.array(owner + done)
                columns = [batch.column("text").take(rows), batch.column("n_bytes").take(rows)]
                columns += [pa.array(c.astype(np.int32)) for c in (begin - texts.offsets[owner], end - begin, place - begin)]
                columns += [pa.array(c.astype(np.uint64).view(np.int64)) for c in (anchor, stretch)]
                yield pa.RecordBatch.from_arrays(columns, ["text", "n_bytes", "at", "size", "shift", "anchor", "stretch"])
                done += len(texts)

    return places


def _counted(parts: DataFrame, key: str, content: str) -> DataFrame:
    """Keys found more than once, and whether their contents differ."""
    found = parts.groupBy(key).agg(F.sum("copies").alias("n"), F.min(content).alias("low"), F.max(content).alias("high"))
    return found.where("n > 1").select(key, (F.col("low") != F.col("high")).alias("mixed"))


def _partings(group: np.ndarray, texts: Texts, base: np.ndarray, sizes: np.ndarray, step: int) -> np.ndarray:
    """group * 1024 + distance from ``base``, going by ``step``, for every distance at which texts of a group part or end."""
    width = int(sizes.max(initial=0))
    away = np.arange(width)
    sides = np.zeros((len(group), 4 + width), np.uint8)
    sides[:, :4] = group.astype(">u4")[:, None].view(np.uint8)
    inside = away < sizes[:, None]
    sides[:, 4:][inside] = texts.data[(base[:, None] + step * away)[inside]]
    order = np.argsort(sides.view(f"S{4 + width}").ravel(), kind="stable")
    same = np.concatenate((sides[order[1:]] == sides[order[:-1]], np.zeros((len(order) - 1, 1), bool)), axis=1)
    parted = np.argmin(same, axis=1) - 4
    own = parted > 0
    return np.unique(np.concatenate((group[order[1:]][own] * 1024 + parted[own], group * 1024 + sizes)))


def _agreement(symbols: np.ndarray, left: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many symbols each suffix shares with the one that agrees with it longest, within its own sequence."""
    best = np.zeros(len(symbols), np.int64)
    a, b, shared = order[1:], order[:-1], 0
    while len(a):
        going = (left[a] > shared) & (left[b] > shared)
        a, b = a[going], b[going]
        going = symbols[a + shared] == symbols[b + shared]
        a, b, shared = a[going], b[going], shared + 1
        best[a], best[b] = shared, shared
    return best


def repeated_spans(group: np.ndarray, texts: Texts, shift: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Stretch, begin and end of the bytes in windows that another stretch of the group has too.

    The stretches of a group are all different, and have the same bytes from ``shift`` on for a while.
    """
    sums = running_hash(BYTE_CODE[texts.data])
    base, size = texts.offsets[:-1] + shift, np.diff(texts.offsets)
    owners, cuts = [], []
    for sizes, step in ((shift, -1), (size - shift, 1)):
        parted = _partings(group, texts, base - (step < 0), sizes, step)
        parted = parted[parted % 1024 > 0]
        first = np.searchsorted(parted, group * 1024)
        n = np.searchsorted(parted, group * 1024 + sizes, "right") - first
        owners.append(np.repeat(np.arange(len(group)), n))
        cuts.append(step * (parted[spread(first, n)] % 1024))
    owner, cut = np.concatenate(owners), np.concatenate(cuts)
    order = np.lexsort((cut, owner))
    owner, cut = owner[order], cut[order]
    # A block is named by all bytes between it and the anchor, so equal names mean equal texts up to there.
    names = span_hashes(sums, base[owner] + np.minimum(cut, 0), base[owner] + np.maximum(cut, 0))
    names = np.unique(mix(names + (group[owner] * 2048 + cut + 1024).astype(np.uint64)), return_inverse=True)[1] + 2

    # Sequences one after the other, each closed by a 1, and a 0 at the very end.
    ends = np.cumsum(np.bincount(owner, minlength=len(group)) + 1)
    at = np.arange(len(owner)) + owner
    symbols, left = np.ones(ends[-1] + 1, np.int64), np.zeros(ends[-1] + 1, np.int64)
    symbols[at], symbols[-1], left[at] = names, 0, ends[owner] - 1 - at
    agreed = _agreement(symbols, left, suffix_order(symbols))

    reach = np.zeros(len(symbols), np.int64)
    reach[at] = cut
    until = np.where(agreed > 0, reach[np.maximum(np.arange(len(symbols)) + agreed - 1, 0)], 0)[at]
    # Windows begin in a block before the anchor, or with the anchor itself.
    following = np.append(cut[1:], 0)
    opening = (cut > 0) & np.append(True, (owner[1:] != owner[:-1]) | (cut[:-1] < 0))
    begin = np.where(opening, 0, cut)
    last = np.minimum(np.where(opening, 0, np.minimum(following, 0) - 1), until - length)
    found = (opening | (cut < 0)) & (last >= begin)
    return owner[found], (begin + shift[owner])[found], (last + shift[owner] + length)[found]


def _settle(length: int):
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", BLOCK_STRETCHES):
            anchor = table["anchor"].to_numpy()
            group = np.cumsum(np.append(False, anchor[1:] != anchor[:-1]))
            content = table["content"].combine_chunks().cast(pa.large_binary())
            offsets = np.frombuffer(content.buffers()[1], np.int64)[content.offset : content.offset + len(content) + 1]
            data = np.frombuffer(content.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            texts = Texts(data, offsets - offsets[0])
            owner, begin, end = repeated_spans(group, texts, table["shift"].to_numpy().astype(np.int64), length)
            copied = np.flatnonzero(table["copies"].to_numpy() > 1)
            owner = np.concatenate((owner, copied))
            begin = np.concatenate((begin, np.zeros(len(copied), np.int64)))
            end = np.concatenate((end, np.diff(texts.offsets)[copied]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[owner]), table["stretch"].combine_chunks().take(pa.array(owner)), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))],
                ["anchor", "stretch", "start", "end"],
            )

    return settle


def _halved(parts: DataFrame, length: int) -> DataFrame:
    """Both halves of the windows of each part, keyed by the bytes that all windows of the half have in common.

    ``low`` and ``high`` are the first and last window of a part, counted from the anchor.
    """
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high").alias("high")))
    dealt = parts.withColumn("half", F.explode(halves)).where("half.low <= half.high")
    begin = F.greatest(F.lit(0), F.col("half.low") + F.col("shift"))
    last = F.least(F.length("content") - length, F.col("half.high") + F.col("shift"))
    dealt = dealt.withColumn("begin", begin).withColumn("last", last).where("begin <= last").select(
        "anchor", "stretch", "copies", (F.col("at") + F.col("begin")).alias("at"), (F.col("shift") - F.col("begin")).alias("shift"),
        F.col("half.low").alias("low"), F.col("half.high").alias("high"),
        F.substring("content", F.col("begin") + 1, F.col("last") - F.col("begin") + length).alias("content"),
    )
    common = F.substring("content", F.col("high") + F.col("shift") + 1, F.col("low") - F.col("high") + length)
    return dealt.withColumn("common", F.xxhash64("anchor", "low", common)).withColumn("own", F.xxhash64("content"))


def _settle_crowds(parts: DataFrame, length: int) -> Iterator[DataFrame]:
    """Repeated spans around anchors with very many different stretches, half by half."""
    parts = parts.select("*", F.lit(0).alias("at"), F.lit(CORE - length).alias("low"), F.lit(0).alias("high"))
    while not parts.isEmpty():
        parts = stored(_halved(parts, length), "crowded_halves")
        parts = parts.join(_counted(parts, "common", "own"), "common")
        yield parts.where("not mixed").select("anchor", "stretch", F.col("at").alias("start"), (F.col("at") + F.length("content")).cast("int").alias("end"))
        parts = parts.where("mixed").drop("common", "own", "mixed")


def _without(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Removed bytes, number of removed runs and the bytes that stay, of each text with its spans; null stays null."""
    found = []
    for own, parts in zip(text, spans, strict=True):
        if not parts.is_valid:
            found.append(None)
            continue
        data, kept, removed, runs, at = own.as_buffer().to_pybytes(), [], 0, 0, 0
        for part in sorted((p["start"], p["end"]) for p in parts.as_py()):
            if part[0] > at or not runs:
                kept.append(data[at : part[0]])
                runs, removed, at = runs + 1, removed + part[1] - part[0], part[1]
            elif part[1] > at:
                removed, at = removed + part[1] - at, part[1]
        found.append({"n_removed": removed, "n_spans": runs, "kept": b"".join([*kept, data[at:]])})
    return pa.array(found, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def _key(text: Column) -> list[Column]:
    """What texts are joined by: a hash of the content and its length."""
    return [F.xxhash64(text).alias("text"), F.octet_length(text).cast("long").alias("n_bytes")]


def repeated_text_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each text with repeats, by ``text`` hash and ``n_bytes``: ``spans`` of the repeated bytes, which may overlap."""
    texts = docs.where(F.octet_length("text") >= length).select(*_key(F.col("text")), F.col("text").alias("content"))
    places = texts.mapInArrow(_places(length), PLACES_DDL).withColumn("copies", F.lit(1))
    anchors = stored(_counted(places, "anchor", "stretch"), "repeated_anchors")
    # A place in a text settles the rest. Grouped by it alone, the rows are dealt anew, so Spark can split the join's hot anchors.
    rest = [F.min(c).alias(c) for c in ("size", "shift", "anchor", "stretch", "mixed")]
    repeated = places.join(anchors, "anchor").groupBy("text", "n_bytes", "at").agg(*rest, F.sum("copies").alias("copies"))
    repeated = stored(repeated, "repeated_stretches")

    # Of each stretch that has to be compared, one copy is cut from one text.
    samples = repeated.where("mixed").groupBy("anchor", "stretch").agg(F.sum("copies").alias("copies"), F.min(F.struct("text", "n_bytes", "at", "size", "shift")).alias("place"))
    by_text = samples.groupBy("place.text", "place.n_bytes").agg(F.collect_list(F.struct("anchor", "stretch", "copies", "place.at", "place.size", "place.shift")).alias("parts"))
    one_of_each = texts.groupBy("text", "n_bytes").agg(F.first("content").alias("content"))
    cut = by_text.join(one_of_each, ["text", "n_bytes"]).select(F.encode("content", "UTF-8").alias("content"), F.explode("parts").alias("part"))
    cut = cut.select("part.anchor", "part.stretch", "part.copies", "part.shift", F.substring("content", F.col("part.at") + 1, F.col("part.size")).alias("content"))
    compared = stored(cut, "compared_stretches")

    crowded = stored(compared.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"), "crowded_anchors")
    ordered = compared.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    found = [ordered.mapInArrow(_settle(length), FOUND_DDL), *_settle_crowds(compared.join(crowded, "anchor", "left_semi"), length)]
    found = stored(reduce(DataFrame.unionByName, found), "repeated_parts")

    equal = repeated.where("not mixed").select("text", "n_bytes", F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end"))
    parted = repeated.where("mixed").join(found, ["anchor", "stretch"]).select("text", "n_bytes", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))
    return equal.unionByName(parted).groupBy("text", "n_bytes").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` as a column ``doc`` beside ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept`` of its text."""
    spans = stored(repeated_text_spans(docs, length), "repeated_text_spans")
    content = F.coalesce("doc.text", F.lit(""))
    rows = docs.select(F.struct("*").alias("doc")).select("doc", *_key(content)).join(spans, ["text", "n_bytes"], "left")
    without = F.arrow_udf(_without, "n_removed long, n_spans long, kept binary")
    cut = without(F.when(F.col("spans").isNotNull(), F.col("doc.text")), "spans")
    return rows.select("doc", "n_bytes", cut.alias("cut")).select(
        "doc",
        "n_bytes",
        *[F.coalesce(f"cut.{c}", F.lit(0)).alias(c) for c in ("n_removed", "n_spans")],
        F.coalesce("cut.kept", F.encode(content, "UTF-8")).alias("kept"),
    )
