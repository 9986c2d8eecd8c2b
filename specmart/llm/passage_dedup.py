"""Repeated passages across documents, found by chaining shared word sequences.

Every text is sampled into seeds: sequences of eight words, the one of smallest hash in
each window, so any long enough shared run has a common seed.  Each seed points to the
first document that holds it, which makes the matches linear in the seeds however many
documents share a passage.  Per pair of documents, matches in the same order are chained
with gap costs through a Fenwick tree.  Chains are then aligned word by word, over small
edits and out to the passage's real ends.

The first document with a seed may hold only a short piece of a passage.  So sequences of
``least_words`` words that no found passage covers, but whose seeds all occur earlier, are
looked up whole in all documents: each that an earlier document holds lies in the passages
found.  Texts are read once, into word codes that all later steps use.

Defined results: words are separated by ASCII white space, A-Z count as a-z; the first
document (smallest ``doc_id``) with a passage keeps it; passages under ``least_words``
words are ignored; null, empty and short texts have none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.llm.common import read_documents, text_or_empty
from specmart.llm.shingle_join import bit_table, in_table
from specmart.session import materialize, temporary_stages

SEED_WORDS = 8
WINDOW = 20
LEAST_WORDS = 50
# A seed is common when it makes up more than one in so many of all seeds.
COMMON_SEEDS = 1000
SEED_VALUE = 8.0
GAP_COST = 0.15
# Size, in bits, of the table that recognises long sequences to look up in all documents.
LOOKUP_BITS = 26
# Words on either side of a chain that its ends may extend over.
MARGIN = 40
# Edited words in a row that an alignment steps over, and equal words needed after.
LARGEST_EDIT = 6
EQUAL_AFTER = 3
# The smallest edit is stepped over; among equals, the one most alike in both texts.
_STEPS = np.arange(LARGEST_EDIT + 1)
EDIT_COST = 16 * (_STEPS[:, None] + _STEPS) + np.abs(_STEPS[:, None] - _STEPS)
CHAINS = "doc_id long, source_id long, places array<int>, sources array<int>"
MULTIPLIER = 0x9E3779B97F4A7C15
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ value >> np.uint64(32)) * np.uint64(0xFF51AFD7ED558CCD)
    return value ^ value >> np.uint64(32)


class WordCodes:
    """31-bit codes of a text's words: polynomials of their bytes, from running sums over the text."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, text: str) -> np.ndarray:
        raw = np.frombuffer(text.encode().lower(), np.uint8)
        if len(raw) > len(self.powers):
            factors = np.full((2, 2 * len(raw)), [[MULTIPLIER], [pow(MULTIPLIER, -1, 2**64)]], np.uint64)
            factors[:, 0] = 1
            self.powers, self.inverses = np.cumprod(factors, axis=1)
        edges = np.flatnonzero(np.diff(~IS_SPACE[raw], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw + np.uint8(1)) * self.powers[: len(raw)], out=total[1:])
        return _mixed((total[ends] - total[starts]) * self.inverses[starts]) >> np.uint64(33)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all sequences of ``length`` words, joined from sequences of doubling lengths."""
    n = max(0, len(words) - length + 1)
    value, done = np.zeros(n, np.uint64), 0
    part, size, power = words.astype(np.uint64), 1, MULTIPLIER
    while n and size <= length:
        factor = np.uint64(power)
        if length & size:
            value = value * factor + part[done : done + n]
            done += size
        part = part[:-size] * factor + part[size:]
        size, power = 2 * size, power * power % 2**64
    return _mixed(value)


def window_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all sequences of ``SEED_WORDS`` words, and each window's seed among them."""
    value = sequence_hashes(words, SEED_WORDS)
    if not len(value):
        return value, np.zeros(0, np.int64)
    # The lowest 6 bits hold the place, so that a window's minimum tells where it is.
    size, width = min(WINDOW, len(value)), 1
    least = value & ~np.uint64(63) | np.arange(len(value), dtype=np.uint64) & np.uint64(63)
    while 2 * width <= size:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    windows = np.arange(len(value) - size + 1)
    least = np.minimum(least[: len(windows)], least[size - width :])
    return value, windows + ((least & np.uint64(63)).astype(np.int64) - windows & 63)


def coded_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words``, a code for each word, and the seeds with their places."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = WordCodes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc_id, text in batch.iloc[at : at + 500].itertuples(index=False):
                    codes = coder(text)
                    value, chosen = window_seeds(codes)
                    places = np.unique(chosen)
                    rows.append((doc_id, len(codes), codes.astype(np.int32), value[places].view(np.int64), places.astype(np.int32)))
                yield pd.DataFrame(rows, columns=["doc_id", "n_words", "words", "seed", "place"])

    coded = docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_words int, words array<int>, seed array<long>, place array<int>"
    )
    return materialize(coded, "coded-words")


def words_of(coded: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``column`` and ``words`` of the documents that ``ids`` names there (and maybe a few others)."""
    table = bit_table(ids, column)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[in_table(table, batch[column].to_numpy().astype(np.int64))]

    return coded.select(F.col("doc_id").alias(column), "words").mapInPandas(run, f"{column} long, words array<int>")


class MaxTree:
    """Fenwick tree: the best (value, item) among the first places."""

    def __init__(self, size: int):
        self.best = [(float("-inf"), -1)] * (size + 1)

    def put(self, place: int, value: float, item: int) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], (value, item))
            place += place & -place

    def before(self, place: int) -> tuple[float, int]:
        """Over places smaller than ``place``."""
        found = (float("-inf"), -1)
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chains(places: np.ndarray, sources: np.ndarray) -> list[list[int]]:
    """Best chains of matches that rise in both texts, each match in one chain at most.

    A chain scores ``SEED_VALUE`` per match less ``GAP_COST`` per word passed in either text.
    """
    order = np.lexsort((-sources, places))
    rank = np.unique(sources, return_inverse=True)[1]
    tree, score, previous = MaxTree(int(rank.max()) + 1), {}, {}
    for i in order.tolist():
        passed = GAP_COST * float(places[i] + sources[i])
        linked, j = tree.before(int(rank[i]))
        gain = linked - passed
        score[i] = SEED_VALUE + max(0.0, gain)
        previous[i] = j if gain > 0 else -1
        tree.put(int(rank[i]), score[i] + passed, i)
    out, used = [], set()
    for i in sorted(score, key=score.get, reverse=True):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = previous[i]
        if chain:
            out.append(chain[::-1])
    return out


def _extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """How far two word sequences agree from their starts: ends in both, equal words.

    Steps over edits of up to ``LARGEST_EDIT`` words where equal words follow.
    """
    i = j = equal = 0
    while True:
        n = min(len(a) - i, len(b) - j)
        differ = a[i : i + n] != b[j : j + n]
        run = int(differ.argmax()) if differ.any() else n
        i, j, equal = i + run, j + run, equal + run
        if run == n:
            return i, j, equal
        # Where do the next equal words follow, x words on in `a` and y in `b`?
        near = LARGEST_EDIT + EQUAL_AFTER
        same = a[i : i + near, None] == b[None, j : j + near]
        follow = same[:-2, :-2] & same[1:-1, 1:-1] & same[2:, 2:]
        if not follow.any():
            return i, j, equal
        cost = np.where(follow, EDIT_COST[: follow.shape[0], : follow.shape[1]], 999)
        x, y = divmod(int(cost.argmin()), follow.shape[1])
        i, j = i + x, j + y


def aligned_passages(
    a: np.ndarray, b: np.ndarray, places: np.ndarray, sources: np.ndarray, least_words: int
) -> list[tuple[int, int, int, int]]:
    """Passages ``start, end, source start, equal words`` around a chain's matches."""
    found, done = [], 0
    for place, source in zip(places.tolist(), sources.tolist()):
        if place < done:
            continue
        right, _, equal = _extend(a[place:], b[source:])
        left, source_left, before = _extend(a[done:place][::-1], b[:source][::-1])
        start, done = place - left, place + right
        if done - start >= least_words:
            found.append((start, done, source - source_left, equal + before))
    return found


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages that an earlier document holds too.

    Returns ``doc_id, first_word, end_word, source_doc_id, source_first_word, likeness``;
    places count words from 0, the end exclusive; ``likeness`` is the share of equal words.
    """
    if least_words < SEED_WORDS + WINDOW - 1:
        raise ValueError(f"passages under {SEED_WORDS + WINDOW - 1} words may hold no common seed")
    docs = docs.select("doc_id", text_or_empty("text").alias("text"))
    with temporary_stages(docs.sparkSession) as keep:
        return keep(_passages(coded_documents(docs), least_words))


def _matches(seeds: DataFrame, held: DataFrame) -> DataFrame:
    """Per document the ``place`` of each of its ``seeds`` that an earlier document holds.

    ``held`` has the seeds of all documents; ``source_id`` and ``source`` say where the
    first of them has it.  Places rise.
    """
    first = held.groupBy("seed").agg(
        F.min("doc_id").alias("source_id"),
        F.min_by("place", "doc_id").alias("source"),
        F.max("doc_id").alias("last"),
        F.count("*").alias("n"),
    )
    first = materialize(first.where("last > source_id").drop("last"), "seed-sources")
    # A seed of a very common passage would meet all its matches in one task.  At most
    # ``COMMON_SEEDS`` seeds can be this common, so they are broadcast instead.
    is_common = F.col("n") * COMMON_SEEDS > held.count()
    common = F.broadcast(first.where(is_common).drop("n"))
    rest = seeds.join(common.select("seed"), "seed", "left_anti").join(first.where(~is_common).drop("n"), "seed")
    matches = seeds.join(common, "seed").unionByName(rest).where("doc_id > source_id")
    matches = matches.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "source_id", "source"))).alias("m"))
    return materialize(matches.select("doc_id", "m.place", "m.source_id", "m.source"), "matches")


def _passages(coded: DataFrame, least_words: int) -> DataFrame:
    seeds = coded.select("doc_id", F.inline(F.arrays_zip("seed", "place")))
    matches = _matches(seeds, seeds)

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, places, source_ids, sources in batch.itertuples(index=False):
                order = np.argsort(source_ids, kind="stable")
                starts = np.flatnonzero(np.diff(source_ids[order], prepend=source_ids[order[0]] - 1))
                ends = np.append(starts[1:], len(order))
                # What lies between two seeds, or a seed and the end, is shorter than a window.
                reach = places[order[ends - 1]] - places[order[starts]] + SEED_WORDS + 2 * WINDOW + LARGEST_EDIT
                for start, end in zip(starts[reach >= least_words], ends[reach >= least_words]):
                    of_source = order[start:end]
                    for members in chains(places[of_source], sources[of_source]):
                        chosen = of_source[members]
                        rows.append((doc_id, source_ids[chosen[0]], places[chosen], sources[chosen]))
            yield pd.DataFrame(rows, columns=["doc_id", "source_id", "places", "sources"])

    found = materialize(_aligned(coded, matches.mapInPandas(chain, CHAINS), least_words), "chained-passages")
    # Sequences of one passage may each lead to the whole of it.
    more = _aligned(coded, _left_sequences(coded, matches, found, least_words), least_words)
    return found.unionByName(more.dropDuplicates(["doc_id", "first_word", "end_word", "source_doc_id"]))


def _spans(starts: np.ndarray | None, ends: np.ndarray | None) -> list[tuple[int, int]]:
    return [] if starts is None else list(zip(starts.tolist(), ends.tolist()))


def uncovered_words(n_words: int, spans: list[tuple[int, int]]) -> np.ndarray:
    """How many of the words before each place lie in none of ``spans``."""
    bare = np.ones(n_words + 1, np.int64)
    bare[0] = 0
    for start, end in spans:
        bare[start + 1 : end + 1] = 0
    return np.cumsum(bare)


def may_hold_more(n_words: int, places: np.ndarray, spans: list[tuple[int, int]], least_words: int) -> bool:
    """Whether a long sequence outside ``spans`` can have all its seeds at ``places``."""
    parted = np.flatnonzero(np.diff(places) > WINDOW)
    first, last = places[np.append(0, parted + 1)], places[np.append(parted, len(places) - 1)]
    # Its first window's seed is near its start, its last window's seed near its end.
    low = np.maximum(first - WINDOW + 1, 0)
    high = np.minimum(last - (least_words - SEED_WORDS - WINDOW + 1), n_words - least_words)
    low, high = low[low <= high], high[low <= high]
    bare = uncovered_words(n_words, spans)
    return bool((bare[high + least_words] > bare[low]).any())


def left_starts(words: np.ndarray, places: np.ndarray, spans: list[tuple[int, int]], least_words: int) -> np.ndarray:
    """Starts of the long sequences outside ``spans`` whose seeds are all at ``places``.

    Texts that share a sequence share the seeds of all windows inside it.
    """
    value, chosen = window_seeds(words)
    is_known = np.zeros(len(value), bool)
    is_known[places] = True
    known = np.concatenate([[0], np.cumsum(is_known[chosen])])
    starts = np.arange(max(0, len(words) - least_words + 1))
    inside = least_words - SEED_WORDS - WINDOW + 2
    bare = uncovered_words(len(words), spans)
    return starts[(known[starts + inside] - known[starts] == inside) & (bare[starts + least_words] > bare[starts])]


def _left_sequences(coded: DataFrame, matches: DataFrame, found: DataFrame, least_words: int) -> DataFrame:
    """Chains for the words of repeated long sequences that no passage in ``found`` holds."""
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "end_word")).alias("s"))
    spans = spans.select("doc_id", F.col("s.first_word").alias("starts"), F.col("s.end_word").alias("ends"))
    open_docs = matches.select("doc_id", "place").join(coded.select("doc_id", "n_words"), "doc_id").join(spans, "doc_id", "left")

    def still_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            more = [
                may_hold_more(r.n_words, r.place, _spans(r.starts, r.ends), least_words) for r in batch.itertuples(index=False)
            ]
            yield batch[np.array(more, dtype=bool)]

    open_docs = materialize(open_docs.mapInPandas(still_open, open_docs.schema), "open-documents")

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for r in batch.itertuples(index=False):
                places = left_starts(r.words, r.place, _spans(r.starts, r.ends), least_words)
                if len(places):
                    found.append((r.doc_id, sequence_hashes(r.words, least_words)[places], places))
            yield _sequence_rows(found)

    left = open_docs.join(words_of(coded, open_docs, "doc_id"), "doc_id")
    left = materialize(left.mapInPandas(sequences, "seed long, doc_id long, place int"), "left-sequences")
    table = bit_table(left, "seed", LOOKUP_BITS)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, words in batch.itertuples(index=False):
                value = sequence_hashes(words, least_words)
                places = np.flatnonzero(in_table(table, value))
                found.append((doc_id, value[places], places))
            yield _sequence_rows(found)

    held = coded.select("doc_id", "words").where(F.col("n_words") >= least_words)
    held = materialize(held.mapInPandas(search, "seed long, doc_id long, place int"), "held-sequences")
    matches = _matches(left, held).join(spans, "doc_id", "left")

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, places, source_ids, sources, starts, ends in batch.itertuples(index=False):
                for i, length in uncovered_runs(places, source_ids, sources, _spans(starts, ends), least_words):
                    reach = np.array([0, length - min(SEED_WORDS, length)], np.int32)
                    rows.append((doc_id, source_ids[i], places[i] + reach, sources[i] + reach))
            yield pd.DataFrame(rows, columns=["doc_id", "source_id", "places", "sources"])

    return matches.mapInPandas(choose, CHAINS)


def _sequence_rows(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """Rows ``seed, doc_id, place`` from each document's hashes and places."""
    doc_ids, values, places = zip(*found) if found else ((), (), ())
    return pd.DataFrame(
        {
            "seed": np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64),
            "doc_id": np.repeat(np.array(doc_ids, np.int64), [len(p) for p in places]),
            "place": np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int32),
        }
    )


def uncovered_runs(
    places: np.ndarray, source_ids: np.ndarray, sources: np.ndarray, spans: list[tuple[int, int]], least_words: int
) -> list[tuple[int, int]]:
    """Few matches of long sequences that cover all words of theirs outside ``spans``.

    ``places`` rise.  Returns each match's index and how many words agree from there.
    """
    missing = np.zeros(int(places[-1]) + least_words + 1, np.int32)
    np.add.at(missing, places, 1)
    np.add.at(missing, places + least_words, -1)
    missing = np.cumsum(missing) > 0
    for start, end in spans:
        missing[start:end] = False
    # Matches that continue each other agree up to the end of the last.
    parted = (np.diff(places) != 1) | (np.diff(sources) != 1) | (np.diff(source_ids) != 0)
    last = np.append(np.flatnonzero(parted), len(places) - 1)
    out, done = [], 0
    for word in np.flatnonzero(missing).tolist():
        if word >= done:
            i = int(np.searchsorted(places, word, "right")) - 1
            done = int(places[last[np.searchsorted(last, i)]]) + least_words
            out.append((i, done - int(places[i])))
    return out


def _aligned(coded: DataFrame, chained: DataFrame, least_words: int) -> DataFrame:
    """Passages around chains, aligned word by word."""
    chained = materialize(chained, "chains")

    def around(places: str, name: str):
        """The words around a chain and where they start."""
        start = F.greatest(F.element_at(places, 1) - MARGIN, F.lit(0))
        length = F.element_at(places, -1) + SEED_WORDS + MARGIN - start
        return F.slice("words", start + 1, length).alias(name), start.alias(f"{name}_start")

    pairs = chained.join(words_of(coded, chained, "doc_id"), "doc_id").select(
        *chained.columns, *around("places", "a")
    )
    pairs = pairs.join(words_of(coded, chained, "source_id"), "source_id").select(
        "doc_id", "source_id", "places", "sources", "a", "a_start", *around("sources", "b")
    )

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                for start, end, source, equal in aligned_passages(
                    r.a, r.b, r.places - r.a_start, r.sources - r.b_start, least_words
                ):
                    rows.append(
                        (r.doc_id, start + r.a_start, end + r.a_start, r.source_id, source + r.b_start, equal / (end - start))
                    )
            yield pd.DataFrame(
                rows,
                columns=["doc_id", "first_word", "end_word", "source_doc_id", "source_first_word", "likeness"],
            )

    return pairs.mapInPandas(
        align,
        "doc_id long, first_word int, end_word int, source_doc_id long, source_first_word int, likeness double",
    )


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without these ranges of words and the space after them."""
    words = list(re.finditer(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", text))
    kept, at = [], 0
    for start, end in sorted(spans):
        if end > at:
            begin = words[at].start() if at else 0
            kept.append(text[begin : words[max(start, at)].start()])
            at = end
    return "".join(kept) + (text[words[at].start() :] if at < len(words) else "")


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without passages that an earlier document holds; emptied documents go."""
    spans = (
        repeated_passages(docs, least_words)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("first_word", "end_word")).alias("s"))
        .select("doc_id", F.col("s.first_word").alias("_starts"), F.col("s.end_word").alias("_ends"))
    )
    joined = docs.join(materialize(spans, "passages"), "doc_id", "left").select(*docs.columns, "_starts", "_ends")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [
                t if starts is None else without_words(t, list(zip(starts.tolist(), ends.tolist())))
                for t, starts, ends in zip(batch.text, batch["_starts"], batch["_ends"])
            ]
            emptied = [s is not None and not t.strip() for s, t in zip(batch["_starts"], text)]
            yield batch.assign(text=text).drop(columns=["_starts", "_ends"])[~np.array(emptied, dtype=bool)]

    touched = joined.where("_starts is not null").mapInPandas(cut, docs.schema)
    return joined.where("_starts is null").select(*docs.columns).unionByName(touched)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the whole corpus."""
    return repeated_passages(read_documents(spark, data_dir))
