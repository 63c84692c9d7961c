"""Find secrets in texts, with a random forest to drop false positives.

Candidates are

- whatever a secret-like name introduces (``password: ``, ``api_key = "``), at
  any length and with any signs: up to the closing quote, else up to a space or
  double quote, without punctuation at its end;
- words that begin like well-known keys (``AKIA``);
- long runs of key-like characters that hold a digit or follow an assignment.

A forest judges each by its length and character classes, by how unusual its
character transitions are in this corpus, by how much of it the corpus's
frequent words cover, by the path and by the words beside it. It is trained
from labelled findings; the transitions and the word list are counted over all
texts. Of candidates that overlap, the longest secret stays.

Defined cases: null and empty texts have no findings; a null path counts as an
empty one; repeated rows are judged alike; an empty corpus gives no findings.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvest_panel.llm.findings import Finding, labelled_findings
from harvest_panel.llm.forest import Forest, fit_forest
from harvest_panel.llm.text import LOWER, Texts, text_slices

SHORTEST = 10
DICTIONARY_SIZE = 20_000
CONTEXT = 48
MASK = "[SECRET]"
FOUND = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("probability", pa.float64())]))

SECRET_NAMES = re.compile(r"passw|passphrase|pwd|secret|token|api|key|credential|auth(?!or(?!i))|bearer|private", re.I)
HARMLESS_NAMES = re.compile(r"commit|sha|md5|checksum|digest|uuid|version|card|order|phone|date|build|page|example|sample", re.I)
SECRET_PATHS = re.compile(r"config|\.env|settings|secret|deploy", re.I)
HARMLESS_PATHS = re.compile(r"test|example|fixture|docs?/|sample", re.I)
LETTERS = re.compile(r"[a-z]+")
#: Without the signs, quotes and spaces that part a name from its value.
NAME = re.compile(r"[\w.-]+")

#: Where ``INTRODUCED`` may match; a search for plain words is several times faster. Both are for lower-cased bytes.
CUES = re.compile(SECRET_NAMES.pattern.encode() + rb"|akia|asia|aiza|gh[opsu]_|glpat-|sk_live_|xox[bp]-")
#: A name with a sign, or a plain word for a secret, and the value after it; or a well-known key.
#: The name may go on for 40 signs after its telling part; the value after a longer one has to stand out by itself.
INTRODUCED = re.compile(
    rb"(?:(?:" + SECRET_NAMES.pattern.encode() + rb""")[\w-]{0,40}+[\\"'\])]{0,3}+[ \t]*+[=:]{1,3}+>?[ \t]*+"""
    rb"""|(?<![a-z0-9])(?:passwords?|passwd|passphrase|pwd|secret|token|key|credentials?|bearer)[ \t]++(?![=:]))"""
    rb"""(?=(?P<quote>\\?["'`])(?P<quoted>(?:(?!(?P=quote))(?:\\.|[^\\\n]))++)(?P=quote)|["'`]?(?P<plain>[^\s"]+))"""
    rb"""|(?<![a-z0-9])(?=(?P<known>(?:akia|asia|aiza|gh[opsu]_|glpat-|sk_live_|xox[bp]-)[\w-]{12,}))"""
)
#: Ends the sentence or the call around a value without quotes, not the value.
CLOSING = b".,;:)]}>'`"

IS_KEY = np.zeros(256, bool)
IS_KEY[[c for c in range(128) if chr(c).isalnum() or chr(c) in "_-+/.~"]] = True
IS_DIGIT = np.zeros(256, bool)
IS_DIGIT[list(b"0123456789")] = True
ASSIGNS = np.zeros(256, bool)
ASSIGNS[list(b"=:\"'")] = True

#: Letters in lower case are 0 to 25, digits 26, all else 27.
CLASS = np.full(256, 27, np.int64)
CLASS[list(b"0123456789")] = 26
CLASS[97:123] = CLASS[65:91] = np.arange(26)


def _count_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of 3 to 8 letters (kind 1, packed into a number) and character transitions (kind 0), with their counts."""
    for batch in batches:
        pairs, words, counts = np.zeros(28 * 28, np.int64), [], []
        for texts in text_slices(batch.column("text")):
            code = CLASS[texts.data]
            pairs += np.bincount(code[:-1] * 28 + code[1:], minlength=28 * 28)
            edges = np.flatnonzero(np.diff(np.concatenate(([False], code < 26, [False]))))
            start, size = edges[::2], edges[1::2] - edges[::2]
            start, size = start[(size > 2) & (size < 9)], size[(size > 2) & (size < 9)]
            packed = np.zeros(len(start), np.int64)
            for k in range(8):
                packed = np.where(size > k, packed * 27 + code[np.minimum(start + k, len(code) - 1)] + 1, packed)
            word, n = np.unique(packed, return_counts=True)
            words.append(word)
            counts.append(n)
        word, same = np.unique(np.concatenate(words or [np.zeros(0, np.int64)]), return_inverse=True)
        n = np.bincount(same, np.concatenate(counts), len(word)).astype(np.int64) if len(word) else np.zeros(0, np.int64)
        kind = np.repeat([0, 1], [len(pairs), len(word)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(np.append(np.arange(28 * 28), word)), pa.array(np.append(pairs, n))], ["kind", "item", "n"])


def _decoded(data: np.ndarray) -> str:
    return data.tobytes().decode(errors="ignore")


def _unpacked(word: int) -> str:
    letters = ""
    while word:
        word, letter = divmod(word, 27)
        letters = chr(96 + letter) + letters
    return letters


@dataclass
class SecretModel:
    """What the scanner knows: the corpus's frequent words, its transitions and the forest."""

    dictionary: frozenset[str]
    surprise: np.ndarray
    forest: Forest | None = None

    def coverage(self, value: str) -> float:
        """The share of the value's characters that the longest dictionary words cover, from left to right."""
        covered = 0
        for run in LETTERS.findall(value.lower()):
            at = 0
            while at < len(run):
                size = next((n for n in range(min(8, len(run) - at), 2, -1) if run[at : at + n] in self.dictionary), 0)
                covered += size
                at += size or 1
        return covered / len(value)

    def features(self, found: Iterable[Finding]) -> np.ndarray:
        rows = []
        for f in found:
            raw = np.frombuffer(f.value.encode(), np.uint8)
            code, near = CLASS[raw], " ".join(NAME.findall(f.before)[-2:])
            _, n = np.unique(raw, return_counts=True)
            share = n / len(raw)
            rows.append(
                [
                    len(raw),
                    np.mean(code == 26),
                    np.mean((raw >= 65) & (raw < 91)),
                    np.mean((raw >= 97) & (raw < 123)),
                    np.mean(code == 27),
                    -(share * np.log2(share)).sum(),
                    self.surprise[code[:-1], code[1:]].sum() / max(1, len(code) - 1),
                    np.sum((code[1:] == 26) != (code[:-1] == 26)) / max(1, len(code) - 1),
                    self.coverage(f.value),
                    bool(SECRET_NAMES.search(near)),
                    bool(HARMLESS_NAMES.search(near)) + bool(HARMLESS_NAMES.match(f.after.strip())),
                    f.before.rstrip(" \"'")[-1:] in ("=", ":"),
                    bool(SECRET_PATHS.search(f.path)) - int(bool(HARMLESS_PATHS.search(f.path))),
                ]
            )
        return np.array(rows, float)

    def findings(self, texts: pa.Array, paths: pa.Array, least: float = 0.5) -> Iterator[list[tuple[int, int, float]]]:
        """For each text (start, end, probability) of its candidates, in bytes; a secret has at least ``least``."""
        row = 0
        for part in text_slices(texts):
            spans = sorted(_key_runs(part) | _introduced(part))
            found = []
            for i, a, b in spans:
                low, high = int(part.offsets[i]), int(part.offsets[i + 1])
                before, after = part.data[max(low, a - CONTEXT) : a], part.data[b : min(high, b + CONTEXT)]
                found.append(Finding(paths[row + i].as_py() or "", _decoded(before), _decoded(part.data[a:b]), _decoded(after), False))
            out: list[list[tuple[int, int, float]]] = [[] for _ in range(len(part))]
            if found:
                for (i, a, b), chance in zip(spans, self.forest.chance(self.features(found)), strict=True):
                    low = int(part.offsets[i])
                    out[i].append((a - low, b - low, float(chance)))
            yield from (_apart(own, least) for own in out)
            row += len(part)


def _key_runs(part: Texts) -> set[tuple[int, int, int]]:
    """(text, start, end) of long runs of key-like characters with a digit or right after an assignment."""
    key = IS_KEY[part.data]
    before, after = np.concatenate(([False], key[:-1])), np.append(key[1:], False)
    edges = part.offsets[:-1][np.diff(part.offsets) > 0]
    before[edges] = after[edges[1:] - 1] = False
    start, end = np.flatnonzero(key & ~before), np.flatnonzero(key & ~after) + 1
    digits = np.concatenate(([0], np.cumsum(IS_DIGIT[part.data])))
    assigned = ASSIGNS[part.data[np.maximum(start - 1, 0)]] & (start > 0)
    wanted = (end - start >= SHORTEST) & ((digits[end] > digits[start]) | assigned)
    start, end = start[wanted], end[wanted]
    owner = np.searchsorted(part.offsets, start, "right") - 1
    runs = set()
    for i, a, b in zip(owner.tolist(), start.tolist(), end.tolist(), strict=True):
        size = len(part.data[a:b].tobytes().rstrip(b".-/"))
        if size >= SHORTEST:
            runs.add((i, a, a + size))
    return runs


def _introduced(part: Texts) -> set[tuple[int, int, int]]:
    """(text, start, end) of the values that a secret-like name introduces, and of well-known keys."""
    data, values = LOWER[part.data].tobytes(), set()
    for i, (low, high) in enumerate(pairwise(part.offsets.tolist())):
        text = data[low:high]
        for match in filter(None, (INTRODUCED.match(text, cue.start()) for cue in CUES.finditer(text))):
            start, end = match.span(match.lastgroup)
            if match.lastgroup == "plain":
                end = start + len(match["plain"].rstrip(CLOSING))
            if end > start:
                values.add((i, low + start, low + end))
    return values


def _apart(found: list[tuple[int, int, float]], least: float) -> list[tuple[int, int, float]]:
    """Of candidates that overlap only one: secrets before others, then the longest."""
    kept: list[tuple[int, int, float]] = []
    for own in sorted(found, key=lambda f: (f[2] < least, f[0] - f[1], f[0])):
        at = bisect(kept, own)
        if (at == 0 or kept[at - 1][1] <= own[0]) and (at == len(kept) or own[1] <= kept[at][0]):
            kept.insert(at, own)
    return kept


def learn_secrets(docs: DataFrame, findings: list[Finding] | None = None) -> SecretModel:
    """Count the corpus's words and transitions, and train the forest on labelled findings.

    Without ``findings`` the made-up ones of ``labelled_findings`` serve. To the
    driver go 784 transitions and at most ``DICTIONARY_SIZE`` words.
    """
    counts = docs.select("text").mapInArrow(_count_corpus, "kind int, item long, n long").groupBy("kind", "item").agg(F.sum("n").alias("n"))
    # Transitions sort first, then the most frequent words.
    kept = counts.orderBy("kind", F.col("n").desc(), "item").limit(28 * 28 + DICTIONARY_SIZE).toPandas()
    pairs = np.ones((28, 28))
    own = kept[kept["kind"] == 0]
    pairs.ravel()[own["item"].to_numpy()] += own["n"].to_numpy()
    words = [_unpacked(int(w)) for w in kept[kept["kind"] == 1]["item"]]
    model = SecretModel(frozenset(words), -np.log2(pairs / pairs.sum(axis=1, keepdims=True)))
    findings = labelled_findings(words[:2000]) if findings is None else findings
    model.forest = fit_forest(model.features(findings), np.array([f.secret for f in findings]).astype(int))
    return model


def find_secrets(model: SecretModel, text: Column | str, path: Column | str) -> Column:
    """Candidates of a text as an array of (start, length, probability), in characters."""

    def find(texts: pa.Array, paths: pa.Array) -> pa.Array:
        rows = []
        for i, found in enumerate(model.findings(texts, paths)):
            raw = texts[i].as_py().encode() if found else b""
            rows.append([(len(raw[:a].decode()), len(raw[a:b].decode()), chance) for a, b, chance in found])
        return pa.array([[dict(zip(("start", "length", "probability"), f, strict=True)) for f in r] for r in rows], FOUND)

    return F.arrow_udf(find, "array<struct<start: int, length: int, probability: double>>")(text, path)


def mask_secrets(model: SecretModel, text: Column | str, path: Column | str, least: float = 0.5) -> Column:
    """The text with every secret replaced by a mask; texts without one stay as they are."""

    def mask(texts: pa.Array, paths: pa.Array) -> pa.Array:
        changed = texts.to_pylist()
        for i, found in enumerate(model.findings(texts, paths, least)):
            found = [f for f in found if f[2] >= least]
            if found:
                raw = changed[i].encode()
                for a, b, _ in reversed(found):
                    raw = raw[:a] + MASK.encode() + raw[b:]
                changed[i] = raw.decode()
        return pa.array(changed, pa.string())

    return F.arrow_udf(mask, "string")(text, path)
