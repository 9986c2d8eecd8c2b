"""Spelling variants: words one letter apart, and the usual form behind rare ones.

The vocabulary is held as minimised acceptors.  Composing an acceptor with a transducer
that changes one letter, and with the acceptor again, accepts exactly the pairs of words
one edit apart, and walking the composition lists them.  No acceptor holds the whole
vocabulary: two words one edit apart agree outside a window of their letters, so words
are split by what stands around the window, which fixes the state where each composition
starts.  At first the windows are the two halves of a word.  Where too many words share
the rest, the window is halved again, at the utmost down to one letter.

Defined results: null words don't count, and repeated rows do; an empty table gives an
empty one; a word without near words has no form and is its own root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specmart.llm.common import text_or_empty
from specmart.session import materialize, temporary_stages

LETTERS = "[A-Za-zÀ-ÿ]"
SHORTEST_WORD = 7
LEAST_OCCURRENCES = 2
# A near word is a word's usual form when it is this many times as frequent.
TIMES_AS_FREQUENT = 10
# Letters of the windows that one acceptor holds at most; beyond it, windows are halved.
ACCEPTOR_LETTERS = 40_000

NEAR = "word string, n_near long, best_n long, best string"


def words_of(docs: DataFrame, shortest: int = SHORTEST_WORD) -> DataFrame:
    """``doc_id, word`` for every run of letters of a length, with A to Z lower-cased."""
    runs = F.regexp_extract_all(text_or_empty("text"), F.lit(f"({LETTERS}{{{shortest},}})"), F.lit(1))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", upper, upper.lower())
    )


class Acceptor:
    """A minimised acceptor: equal right languages share one state, whatever led there."""

    def __init__(self) -> None:
        self.edges: list[tuple[tuple[str, int], ...]] = []
        self.accepts: list[bool] = []
        self.known: dict[tuple, int] = {}

    def _state(self, accepting: bool, edges: tuple[tuple[str, int], ...]) -> int:
        state = self.known.setdefault((accepting, edges), len(self.edges))
        if state == len(self.edges):
            self.edges.append(edges)
            self.accepts.append(accepting)
        return state

    def add(self, words: list[str]) -> int:
        """The initial state of an acceptor of these sorted, distinct words."""
        path: list[list] = [[False, []]]  # per letter of the last word: accepting, finished edges
        last = ""
        for word in words:
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            self._finish(path, last, shared)
            path.extend([False, []] for _ in range(len(word) - shared))
            path[-1][0] = True
            last = word
        self._finish(path, last, 0)
        return self._state(path[0][0], tuple(path[0][1]))

    def _finish(self, path: list[list], word: str, keep: int) -> None:
        while len(path) > keep + 1:
            accepting, edges = path.pop()
            path[-1][1].append((word[len(path) - 1], self._state(accepting, tuple(edges))))

    def _common(self, a: int, b: int, barred: str) -> Iterator[str]:
        """Endings that both states accept and that do not start with ``barred``."""
        stack = [(a, b, "")]
        while stack:
            a, b, ending = stack.pop()
            if self.accepts[a] and self.accepts[b]:
                yield ending
            after = dict(self.edges[b])
            for letter, state in self.edges[a]:
                if letter in after and (ending or letter != barred):
                    stack.append((state, after[letter], ending + letter))

    def near_pairs(self, start: int) -> Iterator[tuple[str, str]]:
        """Pairs of words one edit apart: the composition's paths from a state.

        Up to the edit both words are in one state.  A letter left out of a row of equal
        letters counts as the row's last, so that each pair is found once.
        """
        found: dict[tuple[int, int, str], list[str]] = {}

        def common(a: int, b: int, barred: str = "") -> list[str]:
            key = (a, b, barred)
            if key not in found:
                found[key] = list(self._common(a, b, barred))
            return found[key]

        stack = [(start, "")]
        while stack:
            state, before = stack.pop()
            edges = self.edges[state]
            if not edges:
                continue
            for i, (letter, after) in enumerate(edges):
                for ending in common(after, state, letter):
                    yield before + letter + ending, before + ending
                for other, beyond in edges[i + 1 :]:
                    for ending in common(after, beyond):
                        yield before + letter + ending, before + other + ending
                stack.append((after, before + letter))


def _windows(words: DataFrame) -> DataFrame:
    """Each word in both halves, as the longer word of a pair and as the shorter one.

    ``longest`` is the length of the pair's longer word; the window goes from letter
    ``low`` to ``high`` of that one, and all other letters make the ``rest``.
    """
    sizes = F.explode(F.array(F.length("word"), F.length("word") + 1))
    halves = F.explode(F.array(F.struct(F.lit(0).alias("low"), F.expr("longest div 2").alias("high")),
                               F.struct(F.expr("longest div 2").alias("low"), F.col("longest").alias("high"))))
    return words.withColumn("longest", sizes).withColumn("window", halves).select("word", "n", "longest", "window.*")


def _with_rest(windows: DataFrame) -> DataFrame:
    before = F.expr("substring(word, 1, low)")
    after = F.expr("substring(word, length(word) - (longest - high) + 1, longest - high)")
    return windows.withColumn("rest", F.concat_ws("-", "longest", "low", before, after))


def _split_windows(windows: DataFrame) -> DataFrame:
    """Halve windows until the words that share a rest fit into one acceptor."""
    windows = materialize(_with_rest(windows), "word-windows")
    fitting = None
    while True:
        size = F.sum(F.col("high") - F.col("low"))
        crowded = windows.where("high - low > 1").groupBy("rest").agg(size.alias("letters"))
        crowded = materialize(crowded.where(F.col("letters") > ACCEPTOR_LETTERS).select("rest"), "crowded-rests")
        if crowded.isEmpty():
            return windows if fitting is None else fitting.unionByName(windows)
        rest = windows.join(crowded, "rest", "left_anti")
        fitting = rest if fitting is None else fitting.unionByName(rest)
        middle = F.expr("(low + high) div 2")
        halves = F.explode(F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high")))
        halved = windows.join(crowded, "rest", "left_semi").withColumn("window", halves)
        windows = materialize(_with_rest(halved.select("word", "n", "longest", "window.*")), "word-windows")


def _near_in_groups(rows: pd.DataFrame, bounds: list[int]) -> pd.DataFrame:
    """Per word its near words within groups that share a rest: how many, and the best.

    Group i lies between bounds i and i + 1.
    """
    acceptor = Acceptor()
    near: dict[str, list] = {}

    def note(word: str, n: int, other: str) -> None:
        kept = near.get(word)
        if kept is None:
            near[word] = [1, n, other]
            return
        kept[0] += 1
        if n > kept[1] or (n == kept[1] and other < kept[2]):
            kept[1:] = n, other

    words, counts, longests, lows, highs = (rows[c].tolist() for c in ("word", "n", "longest", "low", "high"))
    for start, end in zip(bounds, bounds[1:]):
        if end - start == 1:
            continue
        longest, low, high = longests[start], lows[start], highs[start]
        behind = longest - high
        inside = {words[i][low : len(words[i]) - behind]: i for i in range(start, end)}
        for a, b in acceptor.near_pairs(acceptor.add(sorted(inside))):
            i, j = inside[a], inside[b]
            one, two = words[i], words[j]
            # Shorter pairs have windows of their own, and so have edits that can stand further right.
            if max(len(one), len(two)) == longest and (not behind or one[:high] != two[:high]):
                note(one, counts[j], two)
                note(two, counts[i], one)
    return pd.DataFrame([(w, *kept) for w, kept in near.items()], columns=["word", "n_near", "best_n", "best"])


def _near_in_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Groups lie together in a sorted partition, but a batch may end inside of one."""
    left = None
    for batch in batches:
        if left is not None:
            batch = pd.concat([left, batch], ignore_index=True)
        rests = batch.rest.to_numpy()
        bounds = [0, *(np.flatnonzero(rests[1:] != rests[:-1]) + 1).tolist()]
        left = batch.iloc[bounds[-1] :]
        yield _near_in_groups(batch, bounds)
    if left is not None:
        yield _near_in_groups(left, [0, len(left)])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, best_n, best``: the near words of ``word, n`` rows, words being distinct.

    ``best`` is the most frequent near word, the smallest one of equals.
    """
    windows = _split_windows(_windows(vocabulary))
    sorted_groups = windows.repartition("rest").sortWithinPartitions("rest")
    found = sorted_groups.mapInPandas(_near_in_partition, NEAR)
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best")).select(
        "word", "n_near", (-F.col("_best.n")).alias("best_n"), F.col("_best.word").alias("best")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``word, form`` ends; each pass doubles the steps taken.

    A form is far more frequent than its word, so chains are short and have no circles.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = materialize(roots, "word-roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"))


def group_variants(words: DataFrame) -> DataFrame:
    """Variants among the values of ``word``, one row per occurrence.

    Returns ``word, n, n_near, form, form_n, root`` for every word of at least
    ``SHORTEST_WORD`` letters and ``LEAST_OCCURRENCES`` rows.
    """
    with temporary_stages(words.sparkSession) as keep:
        counted = words.where(F.length("word") >= SHORTEST_WORD).groupBy("word").agg(F.count("*").alias("n"))
        vocabulary = materialize(counted.where(F.col("n") >= LEAST_OCCURRENCES), "vocabulary")
        near = near_words(vocabulary)
        is_form = F.col("best_n") >= TIMES_AS_FREQUENT * F.col("n")
        joined = materialize(
            vocabulary.join(near, "word", "left").select(
                "word",
                "n",
                F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.when(is_form, F.col("best")).alias("form"),
                F.when(is_form, F.col("best_n")).alias("form_n"),
            ),
            "near-words",
        )
        roots = _roots(joined.where("form is not null"))
        return keep(joined.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word")))
