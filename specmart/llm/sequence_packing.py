"""Packing token sequences into as few fixed-length sequences as possible.

Linear grouping scheme.  Lengths are whole numbers up to the capacity, so a
histogram with one count per length describes the whole corpus.  Long lengths are
put in groups of equal cardinality and rounded up to their group's largest; for
these few sizes the fullest configurations are found by exact subset sums.
Actual lengths then take the places of the rounded ones, and short documents fill
what is left, each into the fullest sequence that still has room.

Only the histogram and the resulting plan (both bounded by the capacity) pass the
driver.  Documents find their place on the executors: the n-th piece of a length
takes the n-th place that the plan has for that length.

Defined results: a null or empty text is one piece that holds the end token alone;
repeated texts are packed as often as they occur; an empty table has no pieces.
"""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specmart.llm.byte_bpe import SPLIT_PATTERN
from specmart.llm.common import DOCS_AT_ONCE, read_documents, text_or_empty, tokenizer_file
from specmart.session import materialize

CAPACITY = 1024
END_TOKEN = 2
GROUPS = 4096
# Lengths up to a share of the capacity are short and fill gaps at the end; which
# share packs best depends on the lengths, so each is planned and the best kept.
SHORT_SHARES = (1 / 16, 1 / 8, 1 / 4, 1 / 3)


def _fullest(room: int, sizes: list[int], left: dict[int, int]) -> dict[int, int]:
    """How many of each size fill ``room`` best: an exact bounded subset sum."""
    reached, steps = 1, []
    within = (1 << room + 1) - 1
    usable = [s for s in sizes if s <= room and left[s] > 0]
    for size in usable:
        steps.append(reached)
        for _ in range(min(left[size], room // size)):
            more = (reached | reached << size) & within
            if more == reached:
                break
            reached = more
        if reached >> room:
            break
    total, used = reached.bit_length() - 1, {}
    for size, before in zip(reversed(usable[: len(steps)]), reversed(steps)):
        n = 0
        while not before >> total & 1:
            total -= size
            n += 1
        if n:
            used[size] = n
    return used


def _configurations(rounded: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """(sizes in a sequence, number of such sequences) for the rounded sizes."""
    left, out = dict(rounded), []
    sizes = sorted(left, reverse=True)
    for largest in sizes:
        while left[largest]:
            left[largest] -= 1
            used = Counter(_fullest(capacity - largest, sizes, left))
            left[largest] += 1
            used[largest] += 1
            times = min(left[s] // n for s, n in used.items())
            for s, n in used.items():
                left[s] -= n * times
            out.append((sorted(used.elements(), reverse=True), times))
    return out


def plan_sequences(
    lengths: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS
) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, number of such sequences), covering every count once."""
    plans = [_plan(lengths, capacity, groups, share) for share in SHORT_SHARES]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(
    lengths: dict[int, int], capacity: int, groups: int, short_share: float
) -> list[tuple[tuple[int, ...], int]]:
    short = {s: n for s, n in lengths.items() if n and s <= capacity * short_share}
    long = sorted(((s, n) for s, n in lengths.items() if n and s not in short), reverse=True)
    # Groups of equal cardinality, from the longest; each rounds up to its largest.
    per_group = max(1, -(-sum(n for _, n in long) // groups))
    stock: dict[int, list[list[int]]] = defaultdict(list)
    seen, largest = per_group, 0
    for size, n in long:
        if seen >= per_group:
            seen, largest = 0, size
        seen += n
        stock[largest].append([size, n])
    rounded = {size: sum(n for _, n in members) for size, members in stock.items()}

    bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by room left
    for config, times in _configurations(rounded, capacity):
        while times:
            # Actual lengths take the places; a run lasts while no length runs out.
            picked = Counter()
            for size in config:
                member = next(m for m in stock[size] if m[1] > picked[m[0]])
                picked[member[0]] += 1
            held = {m[0]: m for size in set(config) for m in stock[size] if m[0] in picked}
            run = min(times, *(held[s][1] // n for s, n in picked.items()))
            for s, n in picked.items():
                held[s][1] -= n * run
            times -= run
            sizes = tuple(picked.elements())
            bins[capacity - sum(sizes)].append((sizes, run))

    rooms = sorted(bins)
    for size in sorted(short, reverse=True):
        n = short[size]
        while n:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                if not bins[capacity]:
                    insort(rooms, capacity)
                bins[capacity].append(((), -(-n // (capacity // size))))
                continue
            room = rooms[at]
            sizes, times = bins[room].pop()
            take = min(n, times)
            if times > take:
                bins[room].append((sizes, times - take))
            if not bins[room]:
                rooms.pop(at)
            if not bins[room - size]:
                insort(rooms, room - size)
            bins[room - size].append(((*sizes, size), take))
            n -= take
    return [(sizes, times) for members in bins.values() for sizes, times in members if sizes]


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every whole document, each with its number among equal lengths.

    ``part`` and ``nth`` number the pieces of one length within one task's input,
    so that a global number needs no sort of the corpus.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        encode = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                rows = []
                for doc_id, text in batch.iloc[at : at + DOCS_AT_ONCE].itertuples(index=False):
                    ids = np.array([*encode(text), END_TOKEN], dtype="<u4")
                    first = len(ids) % capacity or capacity
                    starts = [0, *range(first, len(ids), capacity)]
                    for piece, start in enumerate(starts):
                        held = ids[start : start + (capacity if piece else first)]
                        n = len(held)
                        rows.append((doc_id, piece, start, n, zlib.crc32(held.tobytes()), part, seen[n]))
                        seen[n] += 1
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset`` (see the module's text)."""
    cells = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cells = materialize(
        cells.select("part", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")),
        "length-counts",
    )
    # At most one row per length, whatever the corpus.
    lengths = {r.length: r.n for r in cells.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # Places of each length in plan order: from the `key`-th piece on, the
    # sequences count up from `sequence` at one offset.
    taken, runs, sequence = Counter(), [], 0
    for sizes, times in plan_sequences(lengths, capacity):
        offset = 0
        for size in sizes:
            runs.append((size << 48 | taken[size], sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    runs.sort()
    keys, sequences, offsets = np.array(runs, dtype=np.int64).reshape(-1, 3).T

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key = batch.length.to_numpy() << 48 | (batch.before + batch.nth).to_numpy()
            run = np.searchsorted(keys, key, side="right") - 1
            yield batch.drop(columns=["before", "nth"]).assign(
                sequence_id=sequences[run] + key - keys[run], offset=offsets[run]
            )

    return pieces.join(cells.drop("n"), ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "before", "nth"
    ).mapInPandas(
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    return pack_pieces(materialize(tokenized_pieces(docs, vocabulary, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus in sequences of at most 1024 tokens."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"))
