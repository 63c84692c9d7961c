"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams by rank. A text
gets a profile of its own, and the language whose ranks lie nearest wins: the
distance sums how far each n-gram of the text is out of place, and an n-gram
the language's profile lacks costs the profile's whole length.

Letters are lower-cased; everything else counts as one space between words.

Defined cases: a text that is null or has no letters is ``und`` with score 0;
rows with a null language teach nothing; equal distances go to the language
first in the alphabet; an empty training table makes every text ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvest_panel.llm.text import Texts, over_slices, text_slices

UNDETERMINED = "und"
PROFILE_LENGTH = 400
GRAM_SIZES = (1, 2, 3)
PREDICTION = pa.struct([("lang", pa.string()), ("score", pa.float64())])

SPACE = 32
CODE_BITS = 21
#: By code point, about 1 MB; emoji lie among the letters of rare scripts.
IS_LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_codes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-cased letters of all texts, words parted by one space, and the texts' offsets."""
    parts = []
    for i in range(len(texts)):
        text = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode().lower()
        parts.append(np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32))
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
    codes = np.concatenate(parts)
    letter = IS_LETTER[codes]
    codes = np.where(letter, codes, SPACE).astype(np.int64)
    # Each text begins with a space, so a space after a space is always within one text.
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[offsets[:-1]] = True
    return codes[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def gram_keys(codes: np.ndarray) -> np.ndarray:
    """Every n-gram of the codes as one integer; the lone space isn't one."""
    keys = [codes[codes != SPACE]]
    for n in GRAM_SIZES[1:]:
        key = np.zeros(max(0, len(codes) - n + 1), np.int64)
        for k in range(n):
            key = (key << CODE_BITS) | codes[k : k + len(key)]
        # An n-gram may begin or end with the space between words, not hold it inside.
        keys.append(key if n < 3 else key[codes[1 : 1 + len(key)] != SPACE])
    return np.concatenate(keys)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial n-gram counts by language, one batch per batch of texts."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            found: dict[str, list[np.ndarray]] = {"gram": [], "n": []}
            rows = pa.array(np.flatnonzero(langs.indices.to_numpy(zero_copy_only=False) == code))
            for texts in text_slices(batch.column("text").take(rows)):
                gram, n = np.unique(gram_keys(letter_codes(texts)[0]), return_counts=True)
                found["gram"].append(gram)
                found["n"].append(n)
            gram, at = np.unique(np.concatenate(found["gram"]), return_inverse=True)
            n = np.bincount(at, np.concatenate(found["n"]), len(gram)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])


def language_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH) -> DataFrame:
    """(lang, gram, rank) of the most frequent n-grams over all labelled texts; ``labelled`` has text and lang."""
    counts = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
        .select("text", "lang")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    return counts.select("lang", "gram", F.row_number().over(order).alias("rank")).where(F.col("rank") <= length)


def _distances(own: np.ndarray, profiles: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Mean distance from each profile, from 0 (same order) to 1 (nothing in common)."""
    rank = np.arange(1, len(own) + 1)
    out = np.ones(len(profiles))
    for i, (grams, ranks) in enumerate(profiles):
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        away = np.where(grams[at] == own, np.minimum(np.abs(ranks[at] - rank), PROFILE_LENGTH), PROFILE_LENGTH)
        out[i] = away.mean() / PROFILE_LENGTH
    return out


def language_of(profiles: DataFrame):
    """A column function that predicts the language of a text column.

    ``profiles`` goes to the driver and on to every task: at most
    ``PROFILE_LENGTH`` rows for each language.
    """
    table = profiles.orderBy("lang", "gram").toPandas()
    names = sorted(table["lang"].unique())
    ranked = [(g["gram"].to_numpy(), g["rank"].to_numpy()) for _, g in table.groupby("lang", sort=True)]

    def predict(texts: Texts) -> pa.Array:
        langs, scores = [], []
        codes, offsets = letter_codes(texts)
        for i in range(len(texts)):
            own = codes[offsets[i] : offsets[i + 1]]
            if not ranked or not (own != SPACE).any():
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            gram, n = np.unique(gram_keys(own), return_counts=True)
            away = _distances(gram[np.argsort(-n, kind="stable")[:PROFILE_LENGTH]], ranked)
            langs.append(names[int(np.argmin(away))])
            scores.append(float(1 - away.min()))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], fields=list(PREDICTION))

    @F.arrow_udf("lang string, score double")
    def identify(text: pa.Array) -> pa.Array:
        return over_slices(text, predict, PREDICTION)

    # A filter on the prediction would otherwise be pushed below it and predict every text a second time.
    return identify.asNondeterministic()


def identify_languages(docs: DataFrame, labelled: DataFrame, text: Column | str = "text") -> DataFrame:
    """``docs`` as a column ``doc`` beside ``prediction`` (lang, score), learned from ``labelled``."""
    identify = language_of(language_profiles(labelled))
    return docs.select(F.struct("*").alias("doc"), identify(text).alias("prediction"))
