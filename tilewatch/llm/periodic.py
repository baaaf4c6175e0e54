"""Periodic runs: stretches of words that repeat themselves, such as a sentence printed over and over.

Each period has a grid of positions, one period apart. A run of four periods has a grid position in
its first period, from where the words repeat for two more periods at least. So every run is found by
extending the few grid positions that repeat that far, both ways.

Extensions are looked up, not compared word by word. A difference cover is a set of residues such
that any two positions are both in it after the same short shift. Only suffixes at such positions are
sorted. Two positions are compared up to that shift; the rest is the least common prefix between
their places in the sorted order, which a table of range minima gives at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tilewatch.functions.batches import sized_slices
from tilewatch.llm.text import AS_WRITTEN, word_hashes
from tilewatch.session import ship_package

PERIODS = 4  # a run has at least so many
SHORTEST = 6  # and at least so many words

#: Every residue modulo 31 is a difference of two of these.
COVER = (1, 5, 11, 24, 25, 27)
MODULUS = 31
_COVERED = np.isin(np.arange(MODULUS), COVER)
_SHIFTS = np.array([[np.argmax(np.roll(_COVERED, -a) & np.roll(_COVERED, -b)) for b in range(MODULUS)]
                    for a in range(MODULUS)])
_TIED = np.iinfo(np.int32).max
_POINTS = 1 << 20

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


class Minima:
    """The least of any range of values, from tables for ranges of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self._tables = np.empty((max(len(values), 1).bit_length(), len(values)), values.dtype)
        self._tables[0] = values
        for level in range(1, len(self._tables)):
            before, half = self._tables[level - 1], 1 << (level - 1)
            self._tables[level] = before
            np.minimum(before[:-half], before[half:], out=self._tables[level, :-half])

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The least value after the smaller of ``a`` and ``b``, up to the larger; they differ."""
        first, end = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(end - first)[1] - 1
        return np.minimum(self._tables[level, first], self._tables[level, end - (1 << level)])


class Extensions:
    """How far two positions of one text go on alike. ``words`` are ids above 0, with a 0 after each text."""

    def __init__(self, words: np.ndarray):
        self._words = np.r_[words, np.zeros(MODULUS + 1, np.int64)]
        self._order = np.flatnonzero(_COVERED[np.arange(len(words)) % MODULUS])
        ended = np.cumsum(words == 0) - (words == 0)
        text = ended[self._order]
        new = np.r_[True, text[1:] != text[:-1]]
        self._common = np.where(new, 0, _TIED).astype(np.int32)  # of each suffix and the one sorted before it
        self._group = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        for depth in range(0, MODULUS, 2):
            tied = self._tied()
            at = self._order[tied] + depth
            self._split(tied, self._words[at] << 32 | self._words[at + 1],
                        lambda a, b: depth + (self._words[a + depth] == self._words[b + depth]))
        self._rank = np.zeros(len(self._words), np.int64)
        self._rank[self._order] = self._group
        reach = MODULUS
        self._minima = Minima(self._common)
        while len(tied := self._tied()):  # suffixes alike for so many words are sorted by what follows
            self._split(tied, self._rank[self._order[tied] + reach], lambda a, b: reach + self._sorted(a + reach, b + reach))
            self._rank[self._order[tied]] = self._group[tied]
            self._minima = Minima(self._common)
            reach *= 2

    def _tied(self) -> np.ndarray:
        same = self._group[1:] == self._group[:-1]
        return np.flatnonzero(np.r_[same, False] | np.r_[False, same])

    def _split(self, tied: np.ndarray, keys: np.ndarray, common) -> None:
        """Sort each group of tied suffixes by ``keys``, and part those whose keys differ."""
        group = self._group[tied]
        by = np.lexsort((keys, group))
        self._order[tied], keys = self._order[tied][by], keys[by]
        parted = tied[1:][(keys[1:] != keys[:-1]) & (group[1:] == group[:-1])]
        self._common[parted] = common(self._order[parted - 1], self._order[parted])
        self._group[parted] = parted
        self._group[tied] = np.maximum.accumulate(self._group[tied])

    def _sorted(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._minima.after(self._rank[a], self._rank[b])

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of words from ``a`` on that equal those from ``b`` on; ``a`` and ``b`` differ."""
        shift = _SHIFTS[a % MODULUS, b % MODULUS]
        length, alike = shift.copy(), np.ones(len(a), bool)
        for step in range(shift.max(initial=0)):
            ends = alike & (step < shift) & (self._words[a + step] != self._words[b + step])
            length[ends], alike[ends] = step, False
        length[alike] += self._sorted((a + shift)[alike], (b + shift)[alike])
        return length


def repeating_points(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, position and period of the grid positions from where words seem to repeat for two periods more."""
    sizes = np.diff(bounds)
    periods = np.where(sizes >= SHORTEST, sizes // PERIODS, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    ends = np.cumsum((sizes[text] - 1) // period - 2)
    found, first = [(text[:0], text[:0], text[:0])], 0
    while first < len(text):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + _POINTS, "right")))
        counts = np.diff(np.r_[done, ends[first:last]])
        which = np.repeat(np.arange(first, last), counts)
        p = period[which]
        at = bounds[text[which]] + (np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)) * p
        for step in range(MODULUS):
            alike = (step > 2 * p) | (words[at + np.minimum(step, 2 * p)] == words[at + p + np.minimum(step, 2 * p)])
            which, p, at = which[alike], p[alike], at[alike]
            if not len(at):
                break
        found.append((text[which], at, p))
        first = last
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def runs_of(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start in the text, length and smallest period of every run, in this order of columns."""
    text, at, period = repeating_points(words, bounds)
    if not len(text):
        return text, text, text, text
    texts, place = np.unique(text, return_inverse=True)
    sizes = np.diff(bounds)[texts]
    begins = np.cumsum(sizes + 1) - sizes  # with a 0 before the first text and after each
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    line = np.zeros(sizes.sum() + len(sizes) + 1, np.int64)
    line[np.repeat(begins, sizes) + inside] = np.unique(
        words[np.repeat(bounds[texts], sizes) + inside], return_inverse=True)[1] + 1
    at = at - bounds[text] + begins[place]
    ahead = Extensions(line).of(at, at + period)
    at, period, place, ahead = (x[ahead > 2 * period] for x in (at, period, place, ahead))
    back = Extensions(line[::-1]).of(len(line) - at, len(line) - at - period)
    start, length = at - back, back + period + ahead
    enough = length >= np.maximum(SHORTEST, PERIODS * period)
    start, length, period, place = (x[enough] for x in (start, length, period, place))
    order = np.lexsort((period, length, start))
    start, length, period, place = (x[order] for x in (start, length, period, place))
    smallest = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][: len(start)]
    start, length, period, place = (x[smallest] for x in (start, length, period, place))
    order = np.lexsort((period, start))
    return texts[place[order]], (start - begins[place])[order], length[order], period[order]


def collapsed(text: bytes, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> bytes:
    """The words of ``text``, joined by one blank, with only the first period of each run."""
    words = text.split()
    if len(start):
        steps = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
        words = [w for w, inside in zip(words, np.cumsum(steps)[:-1].tolist(), strict=True) if not inside]
    return b" ".join(words)


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of each ``text`` and keep only the first period of each.

    A run has at least six words and four periods, has no smaller period, and can't be extended.
    Returns ``doc_id``, ``runs`` (first word, words and words per period, by start, then period) and
    ``text``, the words that stay, joined by one blank. Words are parted by ASCII white space and
    compared as written. A null text has no words, so no runs and an empty ``text``. Every row is
    judged alone, whatever its ``doc_id``. Other columns are left out.
    """
    ship_package(docs.sparkSession)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("runs", RUNS), T.StructField("text", T.StringType())])

    def read(batches):
        for batch in sized_slices(batches, "text"):
            text, *runs = runs_of(*word_hashes(batch.column("text"), AS_WRITTEN))
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            kept = [collapsed(t or b"", *(x[a:b] for x in runs))
                    for t, a, b in zip(batch.column("text").cast(pa.binary()).to_pylist(), ends[:-1], ends[1:], strict=True)]
            items = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in runs], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), items),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(read, schema)
