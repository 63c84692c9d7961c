"""Near-duplicate documents by HyperMinHash sketches, confirmed on their full shingle sets.

A sketch has 256 registers. Each shingle hash falls into one register by its
first bits, and the register keeps the smallest: the count of its leading
zeros and ten bits of mantissa, two bytes in all. Registers that no shingle
reached borrow another's value by a fixed random order, so short texts
compare as well as long ones. Two sets agree in a register with a probability
of their Jaccard similarity, plus a known rate of chance collisions.

1. Documents with equal shingle sets are one class from the start.
2. Six registers make a band; classes that agree on one of 42 bands share a
   bucket. At a similarity of 0.8 three pairs in a million share none.
3. Within a bucket no group is expanded into all its pairs. The member that
   shares buckets with the most others is the centre and is confirmed against
   the rest: copies of one text may differ from each other by more than from
   the text itself. Buckets whose members are then all connected are done.
   In the others, which hold texts that are alike but not enough, sketches of
   members that aren't connected are compared block by block inside the tasks,
   each pair in the first bucket it shares, and only confirmed links come out.
   So no link that could join two components is passed over, and a large bucket
   is many small pieces of work.
4. A pair is confirmed on the full sets, unless its sketches put it far
   (six standard deviations) below the threshold.

Defined cases: null or empty text has no shingles and is linked with nothing;
fewer words than a shingle has make one shingle of them all; rows that share
a doc_id are versions of one document, and a link of either counts for it; a
row without a doc_id is linked with nothing and stays; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvest_panel.llm.components import component_labels
from harvest_panel.llm.tables import stored
from harvest_panel.llm.text import Texts, mix, over_slices, sequence_hashes, split_words, text_slices, word_hashes

REGISTERS = 256
REGISTER_BITS = 8
MANTISSA_BITS = 10
BAND_ROWS = 6
BANDS = REGISTERS // BAND_ROWS
BLOCK = 512
SURE_DEVIATIONS = 6.0

SKETCH = pa.struct([("n_shingles", pa.int64()), ("set_id", pa.binary()), ("registers", pa.binary())])
#: For each register, the order in which it looks at the others for a value to borrow.
BORROW_ORDER = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)), axis=1).astype(np.uint8)


def shingle_sets(texts: Texts, words_per_shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and where each text's set begins."""
    words = split_words(texts)
    hashes = word_hashes(texts, words, lower=True)
    counts = np.diff(words.first)
    sizes = np.where(counts > 0, np.maximum(counts - words_per_shingle + 1, 1), 0)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    found = np.zeros(offsets[-1], np.uint64)
    owner = words.text_index()
    full = sequence_hashes(hashes, words_per_shingle)
    inside = owner[: len(full)] == owner[words_per_shingle - 1 :] if len(full) else np.zeros(0, bool)
    long = np.repeat(counts >= words_per_shingle, sizes)
    found[long] = full[inside]
    for n in range(1, words_per_shingle):
        short = np.flatnonzero(counts == n)
        found[offsets[short]] = sequence_hashes(hashes, n)[words.first[short]]
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[offsets[:-1][sizes > 0]] = True
    return found[new], np.concatenate(([0], np.cumsum(new)))[offsets]


def registers(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sketch of each set, one row of 256 registers; all 0 for an empty set."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = owner * REGISTERS + (sets >> np.uint64(64 - REGISTER_BITS)).astype(np.int64)
    # Sets are sorted, so the first hash of a register is its smallest.
    least = np.flatnonzero(np.diff(place, prepend=-1))
    rest = (sets[least] << np.uint64(REGISTER_BITS)) >> np.uint64(11)
    zeros = 53 - np.frexp(rest.astype(np.float64))[1].astype(np.uint64)
    mantissa = (rest << zeros) >> np.uint64(52 - MANTISSA_BITS) & np.uint64((1 << MANTISSA_BITS) - 1)
    out = np.zeros((len(offsets) - 1) * REGISTERS, np.uint16)
    out[place[least]] = (zeros << np.uint64(MANTISSA_BITS) | mantissa) + np.uint64(1)
    out = out.reshape(-1, REGISTERS)
    for i in np.flatnonzero((out == 0).any(axis=1) & (np.diff(offsets) > 0)):
        row = out[i]
        filled, empty = np.flatnonzero(row), np.flatnonzero(row == 0)
        row[empty] = row[filled[np.argmin(BORROW_ORDER[empty[:, None], filled], axis=1)]]
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    width = rows.shape[1] * rows.itemsize
    ends = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def sketch(text: Column | str, words_per_shingle: int) -> Column:
    """(n_shingles, set_id, registers) of a text column; equal sets have equal set_id."""

    def of_slice(texts: Texts) -> pa.Array:
        sets, offsets = shingle_sets(texts, words_per_shingle)
        sums = np.zeros((2, len(sets) + 1), np.uint64)
        np.cumsum(mix(sets), out=sums[0, 1:])
        np.cumsum(mix(sets + np.uint64(1)), out=sums[1, 1:])
        ids = (sums[:, offsets[1:]] - sums[:, offsets[:-1]]).T
        columns = [pa.array(np.diff(offsets)), _binary(ids), _binary(registers(sets, offsets))]
        return pa.StructArray.from_arrays(columns, fields=list(SKETCH))

    return F.arrow_udf(lambda column: over_slices(column, of_slice, SKETCH), "n_shingles long, set_id binary, registers binary")(text)


def _register_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per class and band: the bucket that the band's registers name."""
    for batch in batches:
        rows = _register_rows(batch.column("registers"))[:, : BANDS * BAND_ROWS].astype(np.uint64)
        rows = rows.reshape(len(rows), BANDS, BAND_ROWS)
        key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(rows), 1))
        for k in range(BAND_ROWS):
            key = mix(key + rows[:, :, k])
        nodes = np.repeat(batch.column("node").to_numpy(), BANDS)
        band = np.tile(np.arange(BANDS, dtype=np.int32), len(rows))
        yield pa.RecordBatch.from_arrays([pa.array(key.ravel().view(np.int64)), pa.array(band), pa.array(nodes)], ["bucket", "band", "node"])


def chance_collisions(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How likely two unrelated sets of n and m shingles agree in one register.

    The smallest of n / 256 uniform values is about exponential; the sum runs
    over leading-zero counts, in whose range the cells have equal width.
    """
    a, b = n / REGISTERS, m / REGISTERS
    zeros = np.arange(1, 54)[:, None]
    low, high = 0.5**zeros, 0.5 ** (zeros - 1)
    inside = np.exp(-(a + b) * low) - np.exp(-(a + b) * high)
    return a * b / (a + b) * (inside * low).sum(axis=0) / 2**MANTISSA_BITS


def estimated_similarity(first: np.ndarray, second: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less what chance adds."""
    chance = chance_collisions(n, m)
    return ((first == second).mean(axis=1) - chance) / (1 - chance)


def _least_estimate(percent: int) -> float:
    """An estimate that sets of the wanted similarity practically never fall below."""
    wanted = percent / 100
    return wanted - SURE_DEVIATIONS * (wanted * (1 - wanted) / REGISTERS) ** 0.5


def _sets_of(column: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    out = []
    for texts in text_slices(column):
        sets, offsets = shingle_sets(texts, words_per_shingle)
        out += [sets[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return out


def _similar(first: np.ndarray, second: np.ndarray, percent: int) -> bool:
    """Whether two full sets, both sorted, share ``percent`` of their union."""
    at = np.minimum(np.searchsorted(first, second), len(first) - 1)
    common = int((first[at] == second).sum())
    return 100 * common >= percent * (len(first) + len(second) - common)


def _confirm(percent: int, words_per_shingle: int):
    """Whether the full sets of two texts reach the similarity, asked only where the sketches allow it."""
    least = _least_estimate(percent)

    def confirm(
        first: pa.Array, second: pa.Array, n: pa.Array, m: pa.Array, first_registers: pa.Array, second_registers: pa.Array
    ) -> pa.Array:
        linked = np.zeros(len(first), bool)
        if len(first):
            near = estimated_similarity(
                _register_rows(first_registers), _register_rows(second_registers), n.to_numpy().astype(float), m.to_numpy().astype(float)
            )
            likely = np.flatnonzero(near >= least)
            # A centre's text stands beside many others; its set is built once.
            texts = first.take(pa.array(likely)).dictionary_encode()
            centres = _sets_of(texts.dictionary, words_per_shingle)
            others = _sets_of(second.take(pa.array(likely)), words_per_shingle)
            for i, centre, other in zip(likely, texts.indices.to_numpy(), others, strict=True):
                linked[i] = _similar(centres[centre], other, percent)
        return pa.array(linked)

    return F.arrow_udf(confirm, "boolean")


def _confirmed_links(pairs: DataFrame, texts: DataFrame, percent: int, words_per_shingle: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough."""
    pairs = stored(pairs.distinct(), "candidate_pairs")
    left, right = (texts.select(*[F.col(c).alias(f"{side}_{c}") for c in texts.columns]) for side in "ab")
    both = pairs.join(right, F.col("b") == F.col("b_node")).join(left, F.col("a") == F.col("a_node"))
    # Sets whose sizes differ too much can't be similar enough.
    alike = 100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")
    linked = _confirm(percent, words_per_shingle)("a_text", "b_text", "a_n", "b_n", "a_registers", "b_registers")
    return stored(both.where(alike).where(linked).select("a", "b"), "confirmed_links")


def _open_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """(bucket, band, node, label, size) of the buckets that hold members of two components or more."""
    rest = stored(members.join(labels, "node", "left").select("bucket", "band", "node", F.coalesce("label", "node").alias("label")), "labelled_members")
    sizes = rest.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("size"))
    return rest.join(stored(sizes.where("low < high").select("bucket", "size"), "open_buckets"), "bucket")


def _links_in_blocks(members: DataFrame, texts: DataFrame, percent: int, words_per_shingle: int) -> DataFrame:
    """Links (a, b) between members of a bucket that aren't connected yet.

    A bucket is cut into blocks of about ``BLOCK`` members, and each pair of
    blocks is compared on its own; many small buckets share a group of rows.
    """
    least = _least_estimate(percent)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("bucket", "ascending"), ("low", "ascending"), ("high", "ascending")]).combine_chunks()
        names = ("bucket", "band", "low", "high", "own", "node", "label", "n")
        bucket, band, low, high, own, node, label, n = (rows[c].to_numpy() for c in names)
        registers = _register_rows(rows["registers"])
        _, sample, known = np.unique(node, return_index=True, return_inverse=True)
        sets = _sets_of(rows["text"].take(pa.array(sample)).combine_chunks(), words_per_shingle)
        edges = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        found = []
        for a, b in zip(np.append(0, edges), np.append(edges, len(bucket)), strict=True):
            labels, counts = np.unique(label[a:b], return_counts=True)
            largest = labels[np.argmax(counts)]
            # Members of the largest component needn't be compared with each other, only the others with all.
            for i in a + np.flatnonzero(label[a:b] != largest):
                other = np.arange(a, b)
                wanted = (label[a:b] != label[i]) & ((label[a:b] == largest) | (other > i))
                wanted &= 100 * np.minimum(n[i], n[a:b]) >= percent * np.maximum(n[i], n[a:b])
                if low[i] != high[i]:
                    wanted &= own[a:b] != own[i]
                other = other[wanted]
                near = estimated_similarity(registers[other], registers[i], n[other].astype(float), n[i].astype(float))
                other = other[near >= least]
                same = (registers[other] == registers[i])[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).all(axis=2)
                for j in other[np.argmax(same, axis=1) == band[i]]:
                    if _similar(sets[known[i]], sets[known[j]], percent):
                        found.append((node[i], node[j]))
        return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    placed = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    ends = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    placed = stored(placed.select("bucket", "band", "node", "label", "own", *ends), "placed_members")
    groups = max(int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions")), placed.count() // BLOCK)
    group = F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(groups)).alias("group")
    return stored(placed.join(texts, "node").select("*", group).groupBy("group").applyInArrow(compare, "a long, b long"), "block_links")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, component_id and whether it is the one kept.

    Documents are linked if their shingle sets share at least ``percent`` of
    their union; component_id is the smallest doc_id reachable over links.
    """
    docs = docs.select("doc_id", "text")
    sketched = stored(docs.select("doc_id", sketch("text", words_per_shingle).alias("s")).select("doc_id", "s.*"), "sketches")
    comparable = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = stored(comparable.groupBy("set_id").agg(F.min("doc_id").alias("node")), "equal_sets")
    nodes = comparable.join(classes.withColumnRenamed("node", "doc_id"), ["set_id", "doc_id"]).select(
        F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "registers"
    )
    bands = nodes.select("node", "registers").mapInArrow(_bands, "bucket long, band int, node long")
    buckets = bands.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count(F.lit(1)).alias("n"))
    shared = stored(buckets.where("low < high").select("bucket", "n"), "shared_buckets")
    members = stored(bands.join(shared, "bucket"), "bucket_members")
    met = stored(members.groupBy("node").agg(F.sum("n").alias("meets")), "met_nodes")
    rank = F.struct((-F.col("meets")).alias("order"), "node")
    members = stored(members.join(met, "node").select("bucket", "band", "node", rank.alias("rank")), "ranked_members")
    texts = nodes.join(met.select("node"), "node").join(docs, F.col("node") == F.col("doc_id")).select("node", "n", "registers", "text")
    texts = stored(texts, "met_texts")

    centres = stored(members.groupBy("bucket").agg(F.min("rank").alias("centre")), "centres")
    met_centre = members.join(centres, "bucket").where("centre < rank").select(F.col("centre.node").alias("a"), F.col("node").alias("b"))
    links = _confirmed_links(met_centre, texts, percent, words_per_shingle)
    rest = _open_buckets(members, component_labels(links))
    labels = component_labels(links.union(_links_in_blocks(rest, texts, percent, words_per_shingle)))

    labelled = classes.join(labels, "node", "left").select("set_id", F.coalesce("label", "node").alias("component"))
    # Distinct classes can share their smallest doc_id; each set_id still stands here once.
    labelled = stored(labelled, "class_components")
    component = F.when((F.col("n_shingles") > 0), F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return sketched.select("doc_id", "n_shingles", "set_id").join(labelled, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
