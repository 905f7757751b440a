"""Find stretches of a text that repeat with a period, and cut them to one period.

A run is a stretch of words in which words one period apart are equal, as long as
it can be. Runs are found over synchronising sets: at each scale 8, 16, 32, ... a
hash selects positions that depend only on the words right after them, so the same
passage has the same positions wherever it stands. Two neighbouring positions
followed by equal words propose their distance as a period, which is then checked
and extended word by word. Stretches with a period far below the scale would select
everything or nothing; they are left out there, as smaller scales have found them,
and periods under 8 are read off by comparing the text with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run holds its period at least this often, and at least so many words.
LEAST_TIMES, LEAST_WORDS = 4, 6
#: The smallest scale; shorter periods are found by direct comparison.
FIRST_SCALE = 8
#: Words of several texts that are searched together, to spare calls for each text.
TOGETHER = 1 << 20

_NONE = np.uint64(2**64 - 1)
RESULT = ("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, "
          "collapsed: string>")
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Random-looking numbers, different for different ``x``."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _doubled(names: np.ndarray, length: int) -> np.ndarray:
    """Names of all stretches twice as long as those that ``names`` tells apart."""
    return _mixed(names[:-length] * np.uint64(3) + _mixed(names[length:]))


def _same_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements ``a`` and ``b`` have in common from the start."""
    at, step, most = 0, 64, min(len(a), len(b))
    while at < most:
        differ = a[at:at + step][:most - at] != b[at:at + step][:most - at]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + len(differ), 2 * step
    return most


def _short_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs with a period below the first scale, from comparing neighbours."""
    found = []
    for period in range(1, min(FIRST_SCALE, len(words))):
        same = np.concatenate(([False], words[period:] == words[:-period], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= (LEAST_TIMES - 1) * period
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            smaller = (p for p in range(1, period) if period % p == 0)
            if not any(np.array_equal(words[start:start + period], words[start + p:start + p + period]) for p in smaller):
                found.append((start, end - start + period, period))
    return found


def _synchronising(names: np.ndarray, scale: int, periodic: list[tuple[int, int, int]]) -> np.ndarray:
    """Positions whose stretch, or the next one, has the least name of those starting between them."""
    names = names.copy()
    for start, length, period in periodic:
        if LEAST_TIMES * period <= scale <= length:
            names[start:start + length - scale + 1] = _NONE
    least, width = names, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    first, last = names[:len(least)], names[scale:scale + len(least)]
    return np.flatnonzero((least != _NONE) & ((least == first) | (least == last)))


def _periods(at: np.ndarray, contexts: np.ndarray, scale: int) -> Iterator[tuple[int, int]]:
    """Positions and their distance to the next one with equal words after it, if that fits the scale."""
    order = np.argsort(contexts, kind="stable")
    before, after = order[:-1], order[1:]
    gap = at[after] - at[before]
    near = (contexts[before] == contexts[after]) & (gap >= scale) & (gap < 2 * scale)
    by_period = np.lexsort((at[before][near], gap[near]))
    return zip(at[before][near][by_period].tolist(), gap[near][by_period].tolist())


def find_runs(words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run in texts laid end to end.

    ``words`` holds a number for each word and, after each text, one that occurs
    nowhere else. The texts stand in order of length, the longest first; ``ends``
    are the places behind them. At each scale only texts long enough take part.
    """
    found = _short_periods(words)
    names, scale = _mixed(words.view(np.uint64)), 1
    lengths = np.diff(ends, prepend=0)
    while True:
        taking_part = int(np.searchsorted(-lengths, -LEAST_TIMES * scale, side="right"))
        if not taking_part:
            return [run for run in found if run[1] >= LEAST_WORDS]
        names = names[:ends[taking_part - 1]]
        if len(names) <= 2 * scale:
            return [run for run in found if run[1] >= LEAST_WORDS]
        doubled = _doubled(names, scale)
        if scale >= FIRST_SCALE:
            at = _synchronising(names, scale, [run for run in found if run[0] + run[1] <= len(names)])
            at = at[at < len(doubled)]
            seen = (0, 0)
            for start, period in _periods(at, doubled[at], scale):
                if (period, start) < seen:
                    continue
                ahead = _same_length(words[start:], words[start + period:])
                behind = _same_length(words[:start][::-1], words[:start + period][::-1])
                seen = period, start + ahead
                if behind + ahead >= (LEAST_TIMES - 1) * period:
                    found.append((start - behind, behind + ahead + period, period))
        names, scale = doubled, 2 * scale


def _searched(texts: list[list[bytes]]) -> list[tuple[list[dict], str]]:
    """Runs and collapsed text of each list of words."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    flat = pa.array([word for i in order for word in texts[i]], pa.binary()).dictionary_encode().indices
    numbers = flat.to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    borders = np.cumsum(sizes)
    words = np.insert(numbers, borders, -1 - np.arange(len(order)))
    ends = borders + np.arange(1, len(order) + 1)
    runs: list[list[dict]] = [[] for _ in texts]
    gone: dict[int, np.ndarray] = {}
    for start, length, period in sorted(find_runs(words, ends)):
        place = int(np.searchsorted(ends, start, side="right"))
        text = order[place]
        start -= int(ends[place] - sizes[place] - 1)
        runs[text].append({"start": start, "length": length, "period": period})
        gone.setdefault(text, np.zeros(len(texts[text]), bool))[start + period:start + length] = True
    left = [[w for w, out in zip(words, gone[i]) if not out] if i in gone else words for i, words in enumerate(texts)]
    return [(found, b" ".join(words).decode()) for found, words in zip(runs, left)]


def _search(texts: pa.Array) -> pa.Array:
    results, group, size = [], [], 0
    for text in texts:
        group.append((text.as_py() or "").encode().split())
        size += len(group[-1])
        if size >= TOGETHER:
            results += _searched(group)
            group, size = [], 0
    results += _searched(group)
    return pa.StructArray.from_arrays([pa.array([r[0] for r in results], _RUNS),
                                       pa.array([r[1] for r in results], pa.string())], ["runs", "collapsed"])


def with_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``periodic``: the ``runs`` of each text and its ``collapsed`` text.

    Words are what ASCII white space separates, numbered from 0, and compared as
    written. ``runs`` holds start, length and smallest period of each run of at
    least six words and four periods, by start, then period. The collapsed text
    keeps one period of each run, its words joined by single spaces. NULL and empty
    texts have no runs and collapse to an empty text. A column of ``docs`` named
    ``periodic`` is replaced; all rows and other columns stay as they are.
    """
    return docs.withColumn("periodic", F.arrow_udf(_search, RESULT)(text_col))
