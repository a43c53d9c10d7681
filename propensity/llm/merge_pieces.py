"""SentencePiece encoding with merge dropout, and decoding.

The encoder starts from single characters and keeps an agenda of neighbouring pairs
that form a known piece; the best-scored pair merges first.  With dropout, a candidate is
skipped when a hash keyed by the seed, the document and the word's position falls below the
dropout rate, so each occurrence of a word has a draw of its own.  A text then gets varied
segmentations under different seeds, the same one every time under the same seed, and
always decodes to itself.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

SPACE = "▁"
#: Segmentations that a task remembers before it starts afresh, and ids that they may hold.
REMEMBERED, REMEMBERED_IDS = 600_000, 10_000_000
#: Turns of a word's agenda whose skips fit the number under which its segmentation is remembered.
TURNS = 30
#: Letters up to which words are merged side by side; longer ones take a turn of their own.
SHORT = 48
#: Words merged side by side; their arrays fit a core's cache.
SIDE_BY_SIDE = 4096
_MASK = (1 << 64) - 1
_STEP, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_NONE = np.iinfo(np.int64).max
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


def word_keys(digests: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A 64-bit key for each word, from its document's digest and its place there."""
    keys = digests + places.astype(np.uint64) * np.uint64(_STEP)
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(_MIX)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(_STEP)
    return keys ^ (keys >> np.uint64(32))


def skips(keys: np.ndarray, turn: int, limit: int) -> np.ndarray:
    """Whether the words with these keys skip the merge whose turn it is."""
    return (keys ^ np.uint64(turn * _STEP & _MASK)) * np.uint64(_MIX) < np.uint64(limit)


class PieceModel:
    """Vocabulary of a SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.raw = [p.replace(SPACE, " ").encode() for p in self.pieces]  # what each id stands for in a text
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.known = {self.pieces[i]: (model.get_score(i), i) for i in plain}
        inner_space = re.compile(f"[^{SPACE}]{SPACE}")
        odd = "ﬁ ①  a\t"
        if (len(self.bytes) != 256 or any(inner_space.search(p) for p in self.known)
                or model.normalize(odd) != SPACE + odd.replace(" ", SPACE)):
            raise ValueError(f"{path} is not a BPE model with byte fallback, word starts and plain text")
        self.of_letter = np.arange(0x110000) + size  # a letter without a piece has a number beyond them
        for piece, (_, i) in self.known.items():
            if len(piece) == 1:
                self.of_letter[ord(piece)] = i
        made = [(self.known[p[:at]][1] * len(self.of_letter) + self.known[p[at:]][1], i) for p, (_, i) in self.known.items()
                for at in range(1, len(p)) if p[:at] in self.known and p[at:] in self.known]
        self.pairs, self.merged = np.array(sorted(made), np.int64).T
        scores = np.array([model.get_score(i) for i in range(size)])
        self.place = np.unique(-scores, return_inverse=True)[1]  # 0 for the best score
        self.forget()

    def forget(self) -> None:
        """Drop all remembered words and segmentations."""
        # By word without skipped merges, by that number and the turns skipped, or by word and key.
        self.number: defaultdict[str | int | tuple[str, int], int] = defaultdict(count().__next__)
        # The ids of all segmentations in a row; number n has ``sizes[n]`` of them from ``begins[n]``.
        self.ids = np.empty(0, np.int32)
        self.begins, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def segment(self, word: str, dropout: float, key: int) -> tuple[int, ...]:
        """Ids of one word, merged pair by pair; ``key`` decides at which turns the merge is skipped.

        The empty word stands for the character that marks spaces inside the model.
        """
        known, limit = self.known, int(dropout * (1 << 64))
        size = len(word)
        if not size:
            return tuple(self.letter_bytes(SPACE))
        end = list(range(1, size + 1))  # where the symbol that starts here ends; 0 once merged away
        before = list(range(-1, size - 1))
        agenda = [(-found[0], at, at + 1, at + 2) for at in range(size - 1) if (found := known.get(word[at: at + 2]))]
        heapq.heapify(agenda)
        turn = 0
        while agenda:
            _, left, middle, stop = heapq.heappop(agenda)
            if end[left] != middle or end[middle] != stop:
                continue  # one of the two has merged with another since
            turn += 1
            if limit and ((key ^ ((turn - 1) * _STEP & _MASK)) * _MIX & _MASK) < limit:
                continue
            end[left], end[middle] = stop, 0
            if stop < size:
                before[stop] = left
                if found := known.get(word[left: end[stop]]):
                    heapq.heappush(agenda, (-found[0], left, stop, end[stop]))
            if left and (found := known.get(word[before[left]: stop])):
                heapq.heappush(agenda, (-found[0], before[left], left, stop))
        ids, at = [], 0
        while at < size:
            symbol = word[at: end[at]]
            if symbol in known:
                ids.append(known[symbol][1])
            else:
                ids += self.letter_bytes(symbol)
            at = end[at]
        return tuple(ids)

    def segment_all(self, words: list[str], dropout: float, keys: list[int] | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same as ``segment`` for many short words: each round takes the next merge from every word's agenda.

        Returns the ids of all words in a row and how many each word has.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        first = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(words)), sizes)
        start = np.arange(len(letters)) - first[owner]
        symbol, key = self.of_letter[letters], np.array(keys, np.uint64)
        limit = int(dropout * (1 << 64))

        def candidates(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """What each symbol would become with its right neighbour, and its turn (by score, then from the left)."""
            right = np.minimum(at + 1, len(symbol) - 1)
            pair = symbol[at] * len(self.of_letter) + symbol[right]
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            fits = (self.pairs[found] == pair) & (right > at) & (owner[right] == owner[at])
            return self.merged[found], np.where(fits, self.place[self.merged[found]] * SHORT + start[at], _NONE)

        becomes, turn = candidates(np.arange(len(symbol)))
        done = [np.empty((3, 0), np.int64)]
        for number in count():
            if not len(symbol):
                break
            heads = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lengths = np.diff(np.append(heads, len(symbol)))
            best = np.repeat(np.minimum.reduceat(turn, heads), lengths)
            ended = best == _NONE
            done.append(np.stack([owner[ended], start[ended], symbol[ended]]))
            hits = np.flatnonzero((turn == best) & ~ended)
            skipped = skips(key[owner[hits]], number, limit)
            turn[hits[skipped]] = _NONE
            hits = hits[~skipped]
            symbol[hits] = becomes[hits]
            keep = ~ended
            keep[hits + 1] = False
            moved = np.cumsum(keep)[hits] - 1
            symbol, owner, start, becomes, turn = (x[keep] for x in (symbol, owner, start, becomes, turn))
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            if len(changed):
                becomes[changed], turn[changed] = candidates(changed)
        owner, start, symbol = np.concatenate(done, axis=1)
        order = np.argsort(owner * SHORT + start)
        return self.with_bytes(symbol[order], owner[order], len(words))

    def with_bytes(self, symbol: np.ndarray, owner: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words whose letters without a piece become bytes, and how many each word has."""
        odd = symbol >= len(self.pieces)
        spelt = [self.letter_bytes(chr(letter)) for letter in (symbol[odd] - len(self.pieces)).tolist()]
        width = np.ones(len(symbol), np.int64)
        width[odd] = [len(b) for b in spelt]
        ids = np.repeat(symbol, width).astype(np.int32)
        ids[np.repeat(odd, width)] = list(chain.from_iterable(spelt))
        return ids, np.bincount(np.repeat(owner, width), minlength=n_words)

    def letter_bytes(self, letters: str) -> list[int]:
        return [self.bytes[b] for b in letters.encode("utf-8", "surrogatepass")]

    def learn(self, numbers: np.ndarray, words: list[str], dropout: float, keys: np.ndarray) -> None:
        """Segment words and remember the results under the given numbers."""
        letters = np.fromiter(map(len, words), np.int64, len(words))
        is_short = (letters > 0) & (letters <= SHORT)
        short, long = np.flatnonzero(is_short), np.flatnonzero(~is_short)
        short = short[np.argsort(letters[short], kind="stable")]  # words of one length end at about the same turn
        made = [self.segment_all([words[i] for i in own.tolist()], dropout, keys[own])
                for own in (short[at: at + SIDE_BY_SIDE] for at in range(0, len(short), SIDE_BY_SIDE))]
        others = [self.segment(words[i], dropout, int(keys[i])) for i in long.tolist()]
        sizes = np.concatenate([n for _, n in made] + [np.fromiter(map(len, others), np.int64, len(others))])
        numbers = numbers[np.concatenate([short, long])]
        self.sizes[numbers], self.begins[numbers] = sizes, len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, *[ids for ids, _ in made], np.fromiter(chain.from_iterable(others), np.int32)])

    def with_skips(self, numbers: np.ndarray, words: list[str], dropout: float, keys: np.ndarray) -> np.ndarray:
        """The number of each word's segmentation, given the number of the one without skipped merges.

        Which turns are skipped decides the segmentation, so words that skip the same ones share it.  A word has at most
        one merge less than letters, and a turn more for each one skipped.
        """
        limit = int(dropout * (1 << 64))
        turns = np.fromiter(map(len, words), np.int64, len(words)) - 1
        skipped, live = np.zeros(len(words), np.int64), np.flatnonzero(turns > 0)
        for turn in range(TURNS):
            hits = live[skips(keys[live], turn, limit)]
            skipped[hits] |= 1 << turn
            turns[hits] += 1
            live = live[turns[live] > turn + 1]
        numbers = numbers.copy()
        varied = np.flatnonzero(skipped)
        numbers[varied] = list(map(self.number.__getitem__, (numbers[varied] << TURNS | skipped[varied]).tolist()))
        numbers[live] = [self.number[words[i], int(keys[i])] for i in live.tolist()]
        return numbers

    def encode_all(self, texts: list[str], dropout: float = 0.0, seed: int = 0,
                   keys: list[str] | None = None) -> list[np.ndarray]:
        """Ids of each text.  ``keys`` (say, the documents' ids) vary which merges their words skip.

        The character that stands for a space inside the model is stored as its bytes, so it survives.
        """
        if len(self.number) >= REMEMBERED or len(self.ids) >= REMEMBERED_IDS:
            self.forget()
        words: list[str] = []
        ends = [0]
        for text in texts:
            for number, part in enumerate(text.split(SPACE) if text else ()):
                if number:
                    words.append("")  # stands for the character itself
                marked = part.replace(" ", SPACE)
                words += _WORDS.findall(marked if number else SPACE + marked)
            ends.append(len(words))
        numbers, own_keys = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)), np.zeros(len(words), np.uint64)
        if dropout:
            digests = np.array([xxhash.xxh64_intdigest(k, seed) for k in keys or [""] * len(texts)], np.uint64)
            n_words = np.diff(ends)
            own_keys = word_keys(np.repeat(digests, n_words), np.arange(len(words)) - np.repeat(ends[:-1], n_words))
            numbers = self.with_skips(numbers, words, dropout, own_keys)
        new = len(self.number) - len(self.begins)
        self.begins = np.concatenate([self.begins, np.full(new, -1)])
        self.sizes = np.concatenate([self.sizes, np.zeros(new, np.int64)])
        unknown = np.flatnonzero(self.begins[numbers] < 0)
        if len(unknown):
            fresh, at = np.unique(numbers[unknown], return_index=True)
            at = unknown[at]
            self.learn(fresh, [words[i] for i in at.tolist()], dropout, own_keys[at])
        sizes = self.sizes[numbers]
        after = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.begins[numbers] - after[:-1], sizes) + np.arange(after[-1])]
        return [ids[begin:end] for begin, end in zip(after[ends[:-1]], after[ends[1:]])]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")
        return text[1:] if text[:1] == " " else text


@functools.lru_cache(maxsize=2)
def load_pieces(path: str, dropout: float, seed: int) -> PieceModel:
    """The model of one file; segmentations are remembered for one dropout rate and seed."""
    return PieceModel(path)


def encode_texts(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, pieces, restored)`` of every row: the ids of its text under merge dropout.

    ``restored`` tells whether the ids decode to the text.  The same id, text and seed always give the same
    pieces.  A null or empty text has none.  Further columns are ignored.
    """

    @F.pandas_udf("pieces array<int>, restored boolean")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        model = load_pieces(model_path, dropout, seed)
        for keys, texts in batches:
            for at in range(0, len(texts), 500):  # small results keep a worker's memory low
                own = texts.iloc[at: at + 500].tolist()
                made = model.encode_all(own, dropout, seed, keys.iloc[at: at + 500].tolist())
                yield pd.DataFrame({"pieces": made, "restored": [model.decode(p) == t for p, t in zip(made, own)]})

    key, text = F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), encode(key, text).alias("made")).select("id", "made.*")


def decode_pieces(model_path: str):
    """Column function from an array of ids to the text they stand for."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_pieces(model_path, 0.0, 0)
        for batch in batches:
            yield pd.Series([None if ids is None else model.decode(ids) for ids in batch], dtype=object)

    return decode
