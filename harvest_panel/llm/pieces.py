"""SentencePiece encoding and decoding, many words at a time in numpy.

Texts are cut where a word begins; no piece reaches over that place. Equal
words are encoded once, and many words advance together: a substring is a piece
if its hash stands among the sorted hashes of the vocabulary.

- A unigram vocabulary is segmented by Viterbi. Words of equal length get a
  table of piece scores by start and length: for each end position the best of
  all pieces that end there is a maximum over one axis of the table, and its
  length is the backpointer.
- A merge (BPE) vocabulary orders its merges by score and means another
  segmentation than the best sum of scores. The best neighbouring pair of each
  word is merged, all words at once, until no pair is a piece. Only the two
  pairs beside a merged one are looked up anew.

Characters outside the vocabulary become byte pieces, so decoding returns the
text exactly. Only U+2581, which stands for a space in pieces, comes back as one.

Defined cases: null stays null, empty text has no ids, and words over
``LONG_WORD`` characters (texts without spaces) are left to the SentencePiece
library, with equal results.
"""

from __future__ import annotations

import os
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from harvest_panel.llm.text import BASE, Texts, mix, over_slices, running_hash, span_hashes, spread

BLANK = 0x2581
LONG_WORD = 256
#: Words between two of these lengths are merged together.
MERGED_LENGTHS = (1, 8, 16, 64, LONG_WORD)
TABLE_CELLS = 1 << 18
PREFIX_BITS = 20
KNOWN_WORDS = 250_000
DECODED_IDS = 125_000
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM = 1
IDS = pa.list_(pa.int32())


def _mixed(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


class PieceModel:
    """One SentencePiece vocabulary as lookup arrays. ``model`` is the content of a .model file."""

    def __init__(self, model: bytes):
        self.model = model
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.unigram = proto.trainer_spec.model_type == UNIGRAM
        kinds = np.array([p.type for p in proto.pieces])
        usable = np.flatnonzero((kinds == NORMAL) | (kinds == USER_DEFINED))
        codes = [np.frombuffer(p.piece.encode("utf-32-le"), np.uint32) for p in proto.pieces]
        sizes = np.array([len(codes[i]) for i in usable])
        ends = np.cumsum(sizes)
        keys = span_hashes(running_hash(_mixed(np.concatenate([codes[i] for i in usable]))), ends - sizes, ends)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], usable[order].astype(np.int32)
        self.scores = np.array([proto.pieces[i].score for i in self.ids], np.float32)
        prefix = self.keys >> np.uint64(64 - PREFIX_BITS)
        self.first_key = np.full(1 << PREFIX_BITS, -1, np.int32)
        self.first_key[prefix[::-1]] = np.arange(len(prefix))[::-1]
        self.crowd = int(np.bincount(np.unique(prefix, return_inverse=True)[1]).max())
        self.longest = int(sizes.max())
        # Equal scores have equal ranks.
        self.ranks = np.unique(self.scores, return_inverse=True)[1].astype(np.int32)
        self.unknown = int(np.flatnonzero(kinds == UNKNOWN)[0])
        self.unknown_score = float(self.scores.min()) - 10.0
        byte_ids = np.flatnonzero(kinds == BYTE)
        self.byte_ids = byte_ids.astype(np.int32) if len(byte_ids) == 256 else None
        spelled = [
            bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else b"" if p.type == 3 else p.piece.replace("▁", " ").encode()
            for p in proto.pieces
        ]
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelling_size = np.array([len(s) for s in spelled])
        self.spelling_first = np.cumsum(self.spelling_size) - self.spelling_size

        none = np.zeros(0, np.int64)
        self.known = none.astype(np.uint64), none, none, none.astype(np.int32)

    def __reduce__(self):
        return piece_model, (self.model,)

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places among ``hashes`` (flat) that are pieces, and where these stand among the sorted keys.

        The first bits of a hash say where its neighbours in the sorted keys begin; most substrings have none.
        """
        at = self.first_key[hashes >> np.uint64(64 - PREFIX_BITS)]
        place = np.flatnonzero(at >= 0)
        at, hashes = at[place], hashes[place]
        found = self.keys[at] == hashes
        for step in range(1, self.crowd):
            following = np.minimum(at + step, len(self.keys) - 1)
            other = self.keys[following] == hashes
            at = np.where(other, following, at)
            found |= other
        return place[found], at[found]

    def _piece_table(self, mixed: np.ndarray) -> np.ndarray:
        """Which piece each word has by start and length, as its place among the keys; -1 for none."""
        n, length = mixed.shape
        widest = min(length, self.longest)
        table = np.full((widest + 1, n, length), -1, np.int32)
        hashes = np.zeros((n, length), np.uint64)
        for width in range(1, widest + 1):
            hashes = hashes[:, : length - width + 1] + mixed[:, width - 1 :] * np.uint64(pow(BASE, width - 1, 1 << 64))
            place, at = self._look_up(mix(hashes).ravel())
            table[width, place // (length - width + 1), place % (length - width + 1)] = at
        return table

    def _viterbi(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word, end) of every piece on each word's best path."""
        widths, n, length = table.shape
        scores = np.where(table >= 0, self.scores[table], -np.inf)
        scores[1][np.isneginf(scores[1])] = self.unknown_score
        best = np.zeros((length + 1, n), np.float32)
        back = np.zeros((length + 1, n), np.int64)
        for end in range(1, length + 1):
            width = np.arange(min(end, widths - 1), 0, -1)
            paths = best[end - width] + scores[width, :, end - width]
            chosen = np.argmax(paths, axis=0)
            best[end] = paths[chosen, np.arange(n)]
            back[end] = width[chosen]
        on_path = np.zeros((n, length + 1), bool)
        at = np.full(n, length)
        while (at > 0).any():
            on_path[np.arange(n), at] = True
            at = at - back[at, np.arange(n)]
        return np.nonzero(on_path[:, 1:])

    def _best_paths(self, mixed: np.ndarray, start: np.ndarray, sizes: np.ndarray, begins: np.ndarray) -> None:
        """Mark in ``begins`` where the pieces of each word's best path begin."""
        for length in np.unique(sizes).tolist():
            same = start[sizes == length]
            rows = max(1, TABLE_CELLS // (length * (min(length, self.longest) + 1)))
            for at in range(0, len(same), rows):
                own = same[at : at + rows]
                word, end = self._viterbi(self._piece_table(mixed[own[:, None] + np.arange(length)]))
                begins[own[word] + end + 1] = True

    def _merge(self, sums: np.ndarray, start: np.ndarray, sizes: np.ndarray, begins: np.ndarray) -> None:
        """Mark in ``begins`` where pieces begin when each word's best pair has been merged again and again.

        ``pairs`` has a column for each word and a row for each place where two pieces may meet. It holds the rank
        of the pair's score, then the place counted from behind, so of equal pairs the first is the largest; -1 is no piece.
        """
        left, right = np.arange(-1, len(begins) - 1), np.arange(1, len(begins) + 1)
        begins[spread(start, sizes)] = True
        for shorter, longest in pairwise(MERGED_LENGTHS):
            group = (sizes > shorter) & (sizes <= longest)
            first, last = start[group], (start + sizes)[group]
            pairs = np.full((longest, len(first)), -1, np.int32)
            word, middle = np.repeat(np.arange(len(first)), last - first - 1), spread(first + 1, last - first - 1)
            while len(word):
                found, at = self._look_up(span_hashes(sums, left[middle], right[middle]))
                place = middle - first[word]
                rank = np.full(len(word), -1, np.int32)
                rank[found] = self.ranks[at] * LONG_WORD + (LONG_WORD - 1 - place[found])
                pairs[place, word] = rank
                best = pairs.max(axis=0)
                word = np.flatnonzero(best >= 0)
                best = best[word]
                if 2 * len(word) < len(first):
                    pairs, first, last, word = pairs[:, word], first[word], last[word], np.arange(len(word))
                place = LONG_WORD - 1 - best % LONG_WORD
                middle = first[word] + place
                pairs[place, word] = -1
                begins[middle] = False
                before, after = left[middle], right[middle]
                right[before], left[after] = after, before
                inner, outer = before > first[word], after < last[word]
                word, middle = np.concatenate((word[inner], word[outer])), np.concatenate((before[inner], after[outer]))

    def _encode_words(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and how many each has."""
        sizes = end - start
        codes = codes[spread(start, sizes)]
        start = np.cumsum(sizes) - sizes
        mixed = _mixed(codes)
        sums = running_hash(mixed)
        begins = np.zeros(len(codes) + 1, bool)
        short = sizes <= LONG_WORD
        if self.unigram:
            self._best_paths(mixed, start[short], sizes[short], begins)
        else:
            self._merge(sums, start[short], sizes[short], begins)
        begins[start], begins[-1] = True, True
        edges = np.flatnonzero(begins)
        begin, until = edges[:-1], edges[1:]
        at = np.full(len(begin), -1)
        place, key = self._look_up(span_hashes(sums, begin, until))
        at[place] = key
        ids, counts = self.ids[at], np.ones(len(begin), np.int64)
        # What is no piece, an unknown character or a long word, is spelled by several ids.
        at[until - begin > LONG_WORD] = -1
        lone = np.flatnonzero(at < 0)
        if len(lone):
            characters = {c: self._spell(chr(c)) for c in np.unique(codes[begin[lone]]).tolist()}
            spelled = [characters[c] for c in codes[begin[lone]].tolist()]
            for i in np.flatnonzero(until[lone] - begin[lone] > 1):
                spelled[i] = self._spell(codes[begin[lone[i]] : until[lone[i]]].astype(np.uint32).tobytes().decode("utf-32-le"))
            counts[lone] = [len(s) for s in spelled]
            ids = np.repeat(ids, counts)
            ids[spread((np.cumsum(counts) - counts)[lone], counts[lone])] = np.concatenate(spelled)
        return ids, np.diff(np.append(0, np.cumsum(counts))[np.searchsorted(begin, np.append(start, len(codes)))])

    def _spell(self, text: str) -> np.ndarray:
        """The ids of an unknown character, or of a long word with the blank before it."""
        if len(text) > 1:
            return np.array(self.library.encode(text[1:].replace("▁", " ")), np.int32)
        return np.array([self.unknown], np.int32) if self.byte_ids is None else self.byte_ids[np.frombuffer(text.encode(), np.uint8)]

    def _known_words(
        self, keys: np.ndarray, codes: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and where in it each word's ids begin and how many there are.

        The words of earlier slices stay known, up to ``KNOWN_WORDS``; the frequent ones come first.
        """
        hashes, first, sizes, pool = self.known
        at = np.searchsorted(hashes, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(hashes)
        new[inside] = hashes[at[inside]] != keys[inside]
        ids, counts = self._encode_words(codes, start[new], end[new])
        own_first, own_sizes = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
        own_first[new], own_sizes[new] = len(pool) + np.cumsum(counts) - counts, counts
        own_first[~new], own_sizes[~new] = first[at[~new]], sizes[at[~new]]
        pool = np.concatenate((pool, ids))
        if len(hashes) + len(counts) <= KNOWN_WORDS:
            known = ((hashes, keys), (first, own_first), (sizes, own_sizes))
            self.known = *(np.insert(earlier, at[new], own[new]) for earlier, own in known), pool
        return pool, own_first, own_sizes

    def encode(self, texts: Texts) -> pa.Array:
        """The ids of each text."""
        spelled = []
        for i in range(len(texts)):
            raw = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes()
            spelled.append(np.frombuffer((b" " + raw).decode().encode("utf-32-le") if raw else b"", np.uint32))
        offsets = np.concatenate(([0], np.cumsum([len(s) for s in spelled])))
        codes = np.concatenate(spelled).astype(np.uint64)
        codes[codes == 0x20] = BLANK
        blank = codes == BLANK
        begins = blank.copy()
        begins[1:] &= ~blank[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(codes))[: len(start)]
        sums = running_hash(_mixed(codes))
        keys, sample, same = np.unique(span_hashes(sums, start, end), return_index=True, return_inverse=True)
        ids, first, sizes = self._known_words(keys, codes, start[sample], end[sample])
        flat = ids[spread(first[same], sizes[same])]
        ends = np.concatenate(([0], np.cumsum(sizes[same])))[np.searchsorted(start, offsets)]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))

    def decode(self, column: pa.Array) -> pa.Array:
        """The text of each list of ids."""
        offsets, texts, at = column.offsets.to_numpy(), [], 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + DECODED_IDS, "right")) - 1)
            ids = column.values[offsets[at] : offsets[to]].to_numpy().astype(np.int64)
            sizes = self.spelling_size[ids]
            data = self.spelling[spread(self.spelling_first[ids], sizes)].tobytes()
            ends = np.concatenate(([0], np.cumsum(sizes)))[offsets[at : to + 1] - offsets[at]]
            # The space before the first word was added by the encoder.
            texts += [data[a + 1 : b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
            at = to
        return pa.array(texts, pa.string())


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """The vocabulary of a .model file's content; a worker process builds it once for all its tasks."""
    return PieceModel(model)


def default_piece_model() -> str:
    """The 32k-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_piece_model(path: str) -> PieceModel:
    with open(path, "rb") as file:
        return piece_model(file.read())


def encode_pieces(model: PieceModel, text: Column | str) -> Column:
    """The piece ids of a text column."""

    def encode(column: pa.Array) -> pa.Array:
        return over_slices(column, model.encode, IDS)

    text = F.col(text) if isinstance(text, str) else text
    # A filter on the ids would otherwise be pushed below the encoding and encode every text a second time.
    return F.when(text.isNotNull(), F.arrow_udf(encode, "array<int>").asNondeterministic()(text))


def decode_pieces(model: PieceModel, ids: Column | str) -> Column:
    """The text of a column of piece ids."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    known = F.coalesce(ids, F.array().cast("array<int>"))
    return F.when(ids.isNotNull(), F.arrow_udf(model.decode, "string")(known))


def encode_and_compare(model: PieceModel, text: Column | str) -> Column:
    """A struct of the piece ids of a text column and whether they decode to exactly its text; null text: null ids, exact.

    Both are found in one step, so a task needs one worker process, not one for each.
    """

    def encode(column: pa.Array) -> pa.Array:
        ids = over_slices(column, model.encode, IDS)
        return pa.StructArray.from_arrays([ids, pc.equal(model.decode(ids), column.cast(pa.string()))], ["ids", "exact"])

    text = F.col(text) if isinstance(text, str) else text
    both = F.arrow_udf(encode, "ids array<int>, exact boolean").asNondeterministic()(text)
    return F.when(text.isNotNull(), both).otherwise(F.struct(F.lit(None).cast("array<int>").alias("ids"), F.lit(True).alias("exact")))
