"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the bag of its character n-grams and itself, each hashed to a row
of an embedding table; a text is the mean of its words; a softmax layer over
that mean gives the class. Table and layer are trained together, so a
misspelt word scores by the n-grams that it shares with known ones.

The layer is linear, so once trained a text's score is the mean of one number
for each n-gram: the table is folded into a vector before it goes to the tasks.

The training sample is bounded at about ``MAX_SAMPLE`` labelled texts, whole
ones, chosen by the hash of their ids; every text of the corpus is scored.

Defined cases: null text and text without letters or digits get the score of
an empty mean, the layer's bias; rows with null text or label teach nothing;
without any labelled row nothing is known to be toxic, and every score is 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvest_panel.llm.pieces import spread
from harvest_panel.llm.text import BYTE_CODE, LOWER, Texts, over_slices, running_hash, span_hashes, split_words

BUCKET_BITS = 16
DIMENSIONS = 8
GRAM_SIZES = (3, 4, 5)
MAX_SAMPLE = 8000
STEPS = 240
BATCH = 200
RATE = 0.05
DECAY = 0.03
FEATURES = pa.struct([("buckets", pa.binary()), ("weights", pa.binary())])

#: ASCII signs part words as spaces do.
PLAIN = LOWER.copy()
PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 0x20


def word_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words as bags of n-grams, and the words of each text.

    Returns the n-grams' buckets, the distinct word each belongs to, each word's
    place among the distinct ones, and where each text's words begin.
    """
    data = PLAIN[texts.data]
    words = split_words(Texts(data, texts.offsets))
    _, sample, same = np.unique(span_hashes(running_hash(BYTE_CODE[data]), words.start, words.end), return_index=True, return_inverse=True)
    size = words.end[sample] - words.start[sample]
    # Each distinct word once, with a space before and after it.
    end = np.cumsum(size + 2)
    begin = end - size - 2
    letters = np.full(end[-1] if len(end) else 0, 0x20, np.uint8)
    letters[spread(begin + 1, size)] = data[spread(words.start[sample], size)]
    sums = running_hash(BYTE_CODE[letters])
    grams, owners = [span_hashes(sums, begin, end)], [np.arange(len(size))]
    for n in GRAM_SIZES:
        count = np.maximum(size + 2 - n, 0)
        start = spread(begin, count)
        grams.append(span_hashes(sums, start, start + n))
        owners.append(np.repeat(np.arange(len(size)), count))
    bucket = (np.concatenate(grams) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return bucket, np.concatenate(owners), same, words.first


def _features(texts: Texts) -> pa.Array:
    """Each text's n-gram buckets and their weights in the mean over its words."""
    bucket, owner, same, first = word_grams(texts)
    order = np.argsort(owner, kind="stable")
    bucket, counts = bucket[order], np.bincount(owner)
    begin, rows = np.cumsum(counts) - counts, []
    for a, b in zip(first[:-1], first[1:], strict=True):
        word, n = np.unique(same[a:b], return_counts=True)
        weight = np.repeat(n / counts[word] / max(b - a, 1), counts[word]) if len(word) else np.zeros(0)
        total = np.bincount(bucket[spread(begin[word], counts[word])], weight, 1 << BUCKET_BITS) if len(word) else np.zeros(1)
        used = np.flatnonzero(total)
        rows.append((used.astype(np.uint32).tobytes(), total[used].astype(np.float32).tobytes()))
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)], fields=list(FEATURES))


def train(buckets: list[np.ndarray], weights: list[np.ndarray], labels: np.ndarray, seed: int = 5) -> tuple[np.ndarray, float]:
    """The score of each bucket and the bias of a softmax over averaged embeddings, by Adam in small batches."""
    random = np.random.default_rng(seed)
    size = 1 << BUCKET_BITS
    table = random.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32)
    layer = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.log(np.maximum(np.bincount(labels, minlength=2), 1) / max(len(labels), 1)).astype(np.float32)
    values = [table, layer, bias]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    while step < STEPS:
        for rows in np.array_split(random.permutation(len(labels)), max(1, round(len(labels) / BATCH))):
            step += 1
            bucket, weight = np.concatenate([buckets[i] for i in rows]), np.concatenate([weights[i] for i in rows])[:, None]
            sizes = np.array([len(buckets[i]) for i in rows])
            hidden = np.add.reduceat(table[bucket] * weight, np.cumsum(sizes) - sizes)
            logits = hidden @ layer + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = chance / chance.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = np.repeat(error @ layer.T, sizes, axis=0) * weight
            slopes = [np.stack([np.bincount(bucket, back[:, d], size) for d in range(DIMENSIONS)], axis=1), hidden.T @ error, error.sum(axis=0)]
            for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= RATE * DECAY * value
                value -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return (table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def toxicity_of(sample: DataFrame):
    """A column function that scores texts, trained on ``sample`` (text, toxic)."""
    features = F.arrow_udf(lambda text: over_slices(text, _features, FEATURES), "buckets binary, weights binary")
    rows = sample.select(features("text").alias("f"), F.col("toxic").cast("int").alias("toxic")).select("f.*", "toxic").toArrow()
    buckets = [np.frombuffer(b, np.uint32) for b in rows["buckets"].to_pylist()]
    weights = [np.frombuffer(w, np.float32) for w in rows["weights"].to_pylist()]
    labels = rows["toxic"].to_numpy().astype(np.int64)
    filled = [i for i, b in enumerate(buckets) if len(b)]
    scores, bias = np.zeros(1 << BUCKET_BITS, np.float32), -np.inf
    if filled:
        scores, bias = train([buckets[i] for i in filled], [weights[i] for i in filled], labels[filled])

    def score(texts: Texts) -> pa.Array:
        bucket, owner, same, first = word_grams(texts)
        word = np.bincount(owner, scores[bucket]) / np.maximum(np.bincount(owner), 1)
        sums = np.concatenate(([0.0], np.cumsum(word[same])))
        mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
        return pa.array(1 / (1 + np.exp(-np.clip(mean + bias, -700, 700))))

    return F.arrow_udf(lambda text: over_slices(text, score, pa.float64()), "double")


def bounded_sample(labels: DataFrame, max_sample: int) -> DataFrame:
    """About ``max_sample`` of the rows at most, those whose id has the lowest hash; the same ones in every run."""
    share = min(1.0, max_sample / max(labels.count(), 1))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> DataFrame:
    """``docs`` (doc_id, text) as a column ``doc`` beside its ``score``, learned from ``labels`` (doc_id, toxic)."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    # The sample's size is bounded by max_sample, so it goes to the texts and not they to it.
    sample = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(bounded_sample(known, max_sample)), "doc_id")
    return docs.select(F.struct("*").alias("doc"), toxicity_of(sample)("text").alias("score"))
