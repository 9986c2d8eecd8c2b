"""Stretches of a text that repeat the same words over and over, as stuck generators write.

A run of period q is a stretch whose words equal those q places on, that no neighbouring
word extends, and that holds its period at least ``REPEATS`` times.  Its first two copies
start with a long common prefix, so runs come out of the suffixes: they are sorted, and
classes of suffixes are united by decreasing common prefix, each class keeping its start
positions in order.  Positions that a union makes neighbours in their class are the only
pairs that can start a run, namely where their distance is within the common prefix.  Words
in no repeated five-word sequence can't belong to a run and are left out beforehand.

Words are what white space (ASCII) separates.  Defined results: a null or empty text has no
runs and an empty collapsed text.  Repeated rows are treated alike, other columns pass
through, and those named like a result are replaced.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from specmart.llm.common import in_slices

REPEATS = 4
SHORTEST_RUN = 6
# The first two copies of any run share this many words or more: the run's length less its period.
SHORTEST_PREFIX = 5

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _repeated_words(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Places within five-word sequences that occur more than once in their text."""
    n = len(words) - SHORTEST_PREFIX + 1
    if n < 2:
        return np.empty(0, dtype=np.int64)
    # A checksum may only let a sequence through in vain, never hold one back.
    check = text_of[:n].astype(np.uint64)
    for ahead in range(SHORTEST_PREFIX):
        check = check * np.uint64(0x9E3779B97F4A7C15) + words[ahead : ahead + n].astype(np.uint64)
        check ^= check >> np.uint64(29)
    order = np.argsort(check, kind="stable")
    same = check[order[1:]] == check[order[:-1]]
    repeated = np.zeros(n, dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    repeated &= text_of[:n] == text_of[SHORTEST_PREFIX - 1 :]
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + SHORTEST_PREFIX, -1)
    return np.flatnonzero(np.cumsum(covered[:-1]))


def _sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the common prefix of each with the one before it."""
    n, reach = len(symbols), 1
    ranks = [np.unique(symbols, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1:
        rank = ranks[-1]
        ahead = np.zeros(n, dtype=np.int64)
        ahead[: n - reach] = rank[reach:] + 1
        ranks.append(np.unique(rank * (n + 1) + ahead, return_inverse=True)[1])
        reach *= 2
    order = np.empty(n, dtype=np.int64)
    order[ranks[-1]] = np.arange(n)
    common = np.zeros(n, dtype=np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for rank in reversed(ranks[:-1]):
        reach //= 2
        inside = (a < n) & (b < n)
        alike = np.flatnonzero(inside)[rank[a[inside]] == rank[b[inside]]]
        a[alike] += reach
        b[alike] += reach
        common[1:][alike] += reach
    return order, common


def _neighbours(order: np.ndarray, common: np.ndarray):
    """``first, second, common prefix`` of positions that become neighbours in a class.

    Classes are united by decreasing common prefix, the smaller one into the larger.
    Runs are met from their starts on, so most insertions go to the end of a list.
    """
    edges = np.flatnonzero(common >= SHORTEST_PREFIX)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    above: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def find(node: int) -> int:
        root = node
        while (up := above.get(root, root)) != root:
            root = up
        while (up := above.get(node, node)) != root:
            above[node], node = root, up
        return root

    for edge, prefix in zip(edges.tolist(), common[edges].tolist()):
        large, small = find(edge - 1), find(edge)
        into = members.get(large) or [int(order[large])]
        moved = members.get(small) or [int(order[small])]
        if len(into) < len(moved):
            large, small, into, moved = small, large, moved, into
        last = len(moved) - 1
        pairs = []
        for i, position in enumerate(moved):
            at = bisect_left(into, position)
            if at < len(into) and (i == last or into[at] < moved[i + 1]):
                pairs.append((position, into[at], prefix))
            if at and (i == 0 or into[at - 1] > moved[i - 1]):
                pairs.append((into[at - 1], position, prefix))
        for position in moved:
            insort(into, position)
        members.pop(small, None)
        members[large], above[small] = into, large
        yield from pairs


def word_runs(words: np.ndarray, text_of: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs in numbered words of texts laid end to end."""
    places = _repeated_words(words, text_of)
    if not len(places):
        return []
    # Symbols: the kept words, told apart by text, with a symbol of its own at every gap.
    kept = np.unique(text_of[places] * (words.max() + 1) + words[places], return_inverse=True)[1]
    breaks = np.flatnonzero((np.diff(places) > 1) | (np.diff(text_of[places]) > 0)) + 1
    symbols = np.insert(kept, breaks, kept.max() + 1 + np.arange(len(breaks)))
    place_of = np.insert(places, breaks, -1)
    order, common = _sorted_suffixes(symbols)
    runs = []
    for first, second, prefix in _neighbours(order, common):
        period = second - first
        length = period + prefix
        if length < max(SHORTEST_RUN, REPEATS * period):
            continue
        if first == 0 or symbols[first - 1] != symbols[second - 1]:
            runs.append((int(place_of[first]), length, period))
    return sorted(runs)


def _collapse(texts: list[str | None]) -> tuple[list[list[tuple[int, int, int]]], list[str]]:
    """Runs and collapsed text of each text."""
    # Splitting bytes breaks at ASCII white space alone.
    split = [(text or "").encode().split() for text in texts]
    sizes = np.array([len(words) for words in split])
    ends = np.cumsum(sizes)
    everything = np.empty(int(ends[-1]), dtype=object)
    everything[:] = [word for words in split for word in words]
    numbered = pd.factorize(everything)[0] if len(everything) else np.empty(0, dtype=np.int64)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    dropped: dict[int, np.ndarray] = {}
    for start, length, period in word_runs(numbered, np.repeat(np.arange(len(texts)), sizes)):
        text = int(np.searchsorted(ends, start, side="right"))
        own = start - int(ends[text] - sizes[text])
        runs[text].append((own, length, period))
        dropped.setdefault(text, np.zeros(sizes[text], dtype=bool))[own + period : own + length] = True
    for text, gone in dropped.items():
        split[text] = [word for word, drop in zip(split[text], gone.tolist()) if not drop]
    return runs, [b" ".join(words).decode() for words in split]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with ``runs`` (by start, then period) and ``collapsed_text``.

    The collapsed text keeps of every run its first period, and joins words by one space.
    """
    docs = docs.drop("runs", "collapsed_text")
    added = [StructField("runs", ArrayType(RUN)), StructField("collapsed_text", StringType())]

    def convert(batch: pd.DataFrame) -> pd.DataFrame:
        runs, collapsed = _collapse(list(batch.text))
        as_rows = [[dict(zip(RUN.names, run)) for run in found] for found in runs]
        return batch.assign(runs=pd.Series(as_rows, index=batch.index, dtype=object), collapsed_text=collapsed)

    return docs.mapInPandas(in_slices(convert), StructType([*docs.schema.fields, *added]))
