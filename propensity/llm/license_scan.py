"""Finding licence notices inside texts.

A notice may be a line in a very long document, so whole-document similarity is of no
use.  Instead, overlapping windows of word shingles, in sizes that suit the known notices,
are reduced to MinHash values.  A window that shares a band with a template retrieves it, and
the text around that window is then checked exactly: what share of the template's
shingles does it hold?  The number of bands is worked out so that a true notice is
retrieved with the wanted probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from propensity.llm.byte_words import words

SHINGLE = 5
#: Shingles whose windows are compared at once: a multiple of every step between windows.
STRETCH = 1 << 16
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xFF51AFD7ED558CCD], np.uint64)


def shingle_hashes(text: str) -> np.ndarray:
    """64-bit hash of every 5-word shingle of a text, in order."""
    found = [pd.util.hash_array(np.array(some, object)) for some in words(text.encode("utf-8", "surrogatepass")) if some]
    hashes = np.concatenate(found) if found else np.empty(0, np.uint64)
    count = len(hashes) - SHINGLE + 1
    if count < 1:
        return np.empty(0, np.uint64)
    mixed = sum(hashes[k: k + count] * _FACTORS[k] for k in range(SHINGLE))
    return (mixed ^ (mixed >> np.uint64(32))) * _FACTORS[0]


def bands_needed(similarity: float, probability: float) -> int:
    """MinHash values of which one agrees with the given probability, for sets of the given similarity."""
    return 1 if similarity >= 1 else math.ceil(math.log(1 - probability) / math.log(1 - similarity))


class TemplateIndex:
    """Templates by window size and band value."""

    def __init__(self, templates: list[tuple[str, str]], containment: float, probability: float) -> None:
        self.containment = containment
        self.names = [name for name, _ in templates]
        self.shingles = [np.unique(shingle_hashes(text)) for _, text in templates]
        if min(map(len, self.shingles), default=1) == 0:
            raise ValueError(f"a template needs at least {SHINGLE} words")
        sizes: dict[int, list[int]] = {}
        for number, own in enumerate(self.shingles):
            sizes.setdefault(2 ** math.ceil(math.log2(len(own))), []).append(number)
        self.groups, bands = [], 1
        for size, members in sorted(sizes.items()):
            step = max(1, size // 4)
            # The worst case: the shortest template of this size, with as much missing as allowed.
            least = min(len(self.shingles[m]) for m in members)
            held = math.ceil(containment * least)
            bands = max(bands, bands_needed(held / (size + step - 1 + least - held), probability))
            self.groups.append((size, step, members))
        self.factors = np.random.default_rng(5).integers(1, 1 << 63, bands, np.uint64) * np.uint64(2) + np.uint64(1)
        self.keys = []
        for _, _, members in self.groups:
            keys = np.array([self.minima(self.shingles[m]) for m in members])
            self.keys.append((keys, np.unique(keys)))

    def permuted(self, hashes: np.ndarray) -> np.ndarray:
        """One row per band: the hashes in another order each time."""
        return (hashes[None] * self.factors[:, None]) >> np.uint64(16)

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        return self.permuted(hashes).min(axis=1)

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """``(template, first shingle, end)`` of every window that shares a band with a template.

        A long text is compared stretch by stretch, each with the start of the next as far as the longest window reaches.
        """
        reach = max((size + step for size, step, _ in self.groups), default=0)
        return {(template, start + at, end + at) for at in range(0, len(hashes), STRETCH)
                for template, start, end in self._candidates(hashes[at: at + STRETCH + reach])}

    def _candidates(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        found: set[tuple[int, int, int]] = set()
        if not len(hashes):
            return found
        permuted = self.permuted(hashes)
        for (size, step, members), (keys, distinct) in zip(self.groups, self.keys):
            # Minima of steps, then of as many steps as a window spans: any stretch of ``size`` shingles lies in one.
            low = np.minimum.reduceat(permuted, np.arange(0, len(hashes), step), axis=1) if step > 1 else permuted
            span = min(low.shape[1], size // step + (step > 1))
            windows, width = low, 1
            while width < span:
                shift = min(width, span - width)
                windows = np.minimum(windows[:, :-shift], windows[:, shift:])
                width += shift
            at = np.searchsorted(distinct, windows)
            at[at == len(distinct)] = 0
            bands, places = np.nonzero(distinct[at] == windows)
            for band, place in zip(bands, places):
                for row in np.flatnonzero(keys[:, band] == windows[band, place]):
                    found.add((members[row], int(place) * step, int(place) * step + span * step))
        return found

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(name, containment, first word, end word)`` of each notice; where several overlap, the one that matches most."""
        hashes, matches = shingle_hashes(text), set()
        for template, start, end in self.candidates(hashes):
            own = self.shingles[template]
            margin = len(own) // 4
            start = max(0, start - margin)
            places = np.flatnonzero(np.isin(hashes[start: end + margin], own)) + start
            held = len(np.unique(hashes[places]))
            if held >= self.containment * len(own):
                matches.add((-held, -held / len(own), int(places[0]), int(places[-1]) + SHINGLE, self.names[template]))
        chosen: list[tuple[str, float, int, int]] = []
        for _, share, start, end, name in sorted(matches):
            if all(end <= first or start >= last for _, _, first, last in chosen):
                chosen.append((name, -share, start, end))
        return sorted(chosen, key=lambda m: m[2])


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]], id_col: str = "doc_id", text_col: str = "text",
                  containment: float = 0.8, probability: float = 0.999) -> DataFrame:
    """``(id, notices)`` of every row.

    ``templates`` holds pairs of licence name and wording, of at least five words each.  A notice is reported when the text
    holds ``containment`` of its wording's 5-word shingles in one place; ``notices`` lists name, containment, first word and
    end word (as word numbers).  Null, empty and short texts have no notices.  Further columns are ignored.
    """

    @F.pandas_udf("array<struct<license:string,containment:double,first_word:int,end_word:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = TemplateIndex(templates, containment, probability)
        names = ("license", "containment", "first_word", "end_word")
        for texts in batches:
            yield pd.Series([[dict(zip(names, match)) for match in index.scan(t or "")] for t in texts], dtype=object)

    return docs.select(F.col(id_col).alias("id"), scan(F.col(text_col)).alias("notices"))
