"""Exact Jaccard similarity join of documents on word n-grams.

Every text is a set of hashed word shingles.  All sets are read in one global order,
and a set is indexed by a prefix of it.  Shingles that many documents share would make
long posting lists, so such frequent ones are indexed as combinations of two
neighbours and only rare ones alone.  The prefix is extended until two sets that are
similar enough cannot differ in all of their entries:

  Similar sets differ in at most d = (1 - t) / t * size shingles.  A missing shingle
  destroys one single entry or two combinations, an added one at most one combination.
  So 2 * singles + combinations > 2 * d leaves a common entry.

Candidates that share an entry are first held against parity sketches, which never
reject a similar pair, and then verified on their full sets.

Texts with equal sets are one node.  The sets that share an entry are first compared
with one of them, and then with each other where they are still in different groups, so
only links that join separate groups are verified.  Components are therefore exactly
those of all links.

Defined results: words are separated by ASCII white space, A-Z count as a-z; a text
with fewer words than a shingle has its whole sequence as one shingle; null, empty
and blank texts have no shingle and no link.  Sets are compared through 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.llm.common import read_documents, text_or_empty
from specmart.llm.components import connected_components
from specmart.session import materialize, temporary_stages

# A shingle is frequent when so many documents repeat it near another one's copy.
FREQUENT = 40
REPEATS_AMONG = 10_000
# Sets of one entry that are compared in one place: their sketches take half a megabyte.
BLOCK = 4096
# Fixed size, in bits, of the tables that tasks use to recognise ids.
TABLE_BITS = 23
REMEMBERED_WORDS = 500_000
MIX_1, MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
SKETCH_BITS = 1024
# Candidates are held against wider sketches before whole sets are sent to meet.
WIDE_BITS = 16_384


class WordHashes(dict):
    """Hash of each word; the lowest 6 bits hold its length."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word) & ~63 | min(len(word), 63)
        self[word] = value
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(33)) * MIX_1
    x = (x ^ x >> np.uint64(33)) * MIX_2
    return x ^ x >> np.uint64(33)


class Shingler:
    def __init__(self, words: int):
        self.words, self.hashes = words, WordHashes()

    def shingles(self, text: str) -> np.ndarray:
        """Distinct shingle hashes in the global order.

        Shingles of short words come last: they are the likeliest to be frequent.
        """
        found = text.encode().lower().split()
        if not found:
            return np.zeros(0, dtype=np.uint64)
        each = np.fromiter(map(self.hashes.__getitem__, found), np.uint64, len(found))
        size = min(self.words, len(each))
        total, length = np.full(len(each) - size + 1, size, np.uint64), 0
        for i in range(size):
            part = each[i : len(each) - size + 1 + i]
            total = total * np.uint64(0x9E3779B97F4A7C15) + part
            length = length + (part & np.uint64(63))
        short = (length <= 3 * size).astype(np.uint64)
        return np.unique(_mixed(total) >> np.uint64(1) | short << np.uint64(63))


def most_different(size: int, percent: int) -> int:
    """Shingles in which a set of this size can differ from a similar one."""
    return size * (100 - percent) // percent


def set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def bit_table(ids: DataFrame, column: str, bits: int = TABLE_BITS) -> np.ndarray:
    """Which of ``2 ** bits`` slots hold an id: a table of fixed size."""
    slot = F.col(column).bitwiseAND((1 << bits) - 1).cast("int")
    rows = (
        ids.select((slot / 32).cast("int").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), slot % 32).alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    table = np.zeros(1 << bits - 5, dtype=np.uint32)
    table[rows.word.to_numpy(dtype=np.int64)] = rows.bits.to_numpy(dtype=np.uint32)
    return table


def in_table(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slot = ids.astype(np.uint64) & np.uint64(32 * len(table) - 1)
    return (table[(slot >> np.uint64(5)).astype(np.int64)] >> (slot & np.uint64(31)).astype(np.uint32) & 1).astype(bool)


def parity_sketch(shingles: np.ndarray, bits: int) -> bytes:
    """Whether each slot holds an odd number of shingles: sets differ in at least as many."""
    place = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(place, minlength=bits) & 1).tobytes()


def shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_id``, a parity sketch, and the ``repeated`` shingles.

    ``repeated`` holds those of the shortest prefix that other documents met by the same
    task, ``REPEATS_AMONG`` at a time, have too; counting them finds the frequent shingles
    of the corpus without shuffling all others.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        rows, prefixes, seen = [], [], set()
        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text):
                shingles = shingler.shingles(text)
                own = set_id(shingles) if len(shingles) else None
                new = len(shingles) > 1 and own not in seen
                seen.add(own)
                prefixes.append(shingles[: most_different(len(shingles), percent) + 1].copy() if new else shingles[:0])
                rows.append((doc_id, len(shingles), own, parity_sketch(shingles, SKETCH_BITS)))
                if len(rows) == REPEATS_AMONG:
                    yield _with_repeated(rows, prefixes)
                    rows, prefixes, seen = [], [], set()
        if rows:
            yield _with_repeated(rows, prefixes)

    return docs.mapInPandas(
        run, "doc_id long, n_shingles long, set_id long, sketch binary, repeated array<long>"
    )


def _with_repeated(rows: list[tuple], prefixes: list[np.ndarray]) -> pd.DataFrame:
    """The rows with those shingles of each prefix that another prefix holds."""
    flat = np.concatenate(prefixes)
    values, place, counts = np.unique(flat, return_inverse=True, return_counts=True)
    again, ends = counts[place] > 1, np.cumsum([0, *map(len, prefixes)])
    out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "sketch"])
    out["set_id"] = pd.array([r[2] for r in rows], dtype="Int64")
    out["repeated"] = [flat[a:b][again[a:b]].view(np.int64) for a, b in zip(ends[:-1], ends[1:])]
    return out


def index_entries(shingles: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """Entries of one set: rare shingles alone, frequent ones with their next neighbour."""
    different = most_different(len(shingles), percent)
    prefix = shingles[: 2 * different + 2]
    common = in_table(frequent, prefix)
    singles, in_pairs = np.cumsum(~common), np.cumsum(common)
    enough = 2 * singles + np.maximum(in_pairs - 1, 0) > 2 * different
    stop = int(enough.argmax()) + 1 if enough.any() else len(prefix)
    prefix, common = prefix[:stop], common[:stop]
    pairs = prefix[common]
    return np.concatenate([prefix[~common], _mixed(pairs[:-1] * MIX_1 + pairs[1:])])


def postings(docs: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``entry, set_id`` rows; a task indexes a set that it meets again only once."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, seen = Shingler(words), set()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                ids, entries = [], []
                for text in batch.text.iloc[at : at + 1000]:
                    shingles = shingler.shingles(text)
                    if len(shingles) > 1 and (own := set_id(shingles)) not in seen:
                        seen.add(own)
                        ids.append(own)
                        entries.append(index_entries(shingles, percent, frequent).view(np.int64))
                if len(seen) > 1_000_000:
                    seen.clear()
                if ids:
                    yield pd.DataFrame(
                        {"entry": np.concatenate(entries), "set_id": np.repeat(ids, list(map(len, entries)))}
                    )

    return docs.select("text").mapInPandas(run, "entry long, set_id long")


def _may_be_similar(a, b, percent: int) -> np.ndarray:
    """Sketches differ in no more bits than similar sets do in shingles."""
    (n_a, sketch_a), (n_b, sketch_b) = a, b
    bits = np.bitwise_count(sketch_a ^ sketch_b).sum(axis=-1, dtype=np.int64)
    return np.maximum(bits, np.abs(n_a - n_b)) * (100 + percent) <= (100 - percent) * (n_a + n_b)


def _sketches(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(len(column), -1)


def _allowed(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` pairs of sets that their sketches allow."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = ((batch[f"n_{s}"].to_numpy(), _sketches(batch[f"sketch_{s}"])) for s in "ab")
                yield batch[["a", "b"]][_may_be_similar(a, b, percent)]

    for side in "ab":
        own = [F.col(c).alias(f"{name}_{side}") for c, name in (("n_shingles", "n"), ("sketch", "sketch"))]
        pairs = pairs.join(nodes.select(F.col("set_id").alias(side), *own), side)
    return pairs.mapInPandas(run, "a long, b long")


def _first_pairs(shared: DataFrame) -> DataFrame:
    """Each set with the smallest one of each of its entries.

    Near copies share most entries and with them the smallest set, so a group of copies
    gives few pairs per member however large it is.
    """
    return shared.where("least < set_id").select(F.col("least").alias("a"), F.col("set_id").alias("b")).distinct()


def _forest(near: np.ndarray) -> list[tuple[int, int]]:
    """Edges of a spanning forest of the graph with this adjacency matrix."""
    left, edges = np.ones(len(near), dtype=bool), []
    for root in range(len(near)):
        if not left[root]:
            continue
        left[root], todo = False, [root]
        while todo:
            at = todo.pop()
            reached = np.nonzero(near[at] & left)[0]
            left[reached] = False
            edges += [(at, int(r)) for r in reached]
            todo += reached.tolist()
    return edges


def _candidates(percent: int, spanning: bool) -> Callable:
    """Pairs of each list's members that their sketches allow and that no links join yet.

    ``spanning``: only as many of them as could join the members into one group.  A list
    that has more pairs than those is named in a row of its own, without a pair.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: set[tuple[int, int]] = set()
            unfinished = []
            if batch.empty:
                continue
            ids, n, groups = (np.concatenate(batch[c].to_numpy()) for c in ("ids", "sizes", "groups"))
            sketch = _sketches(pd.Series(list(chain.from_iterable(batch.sketch))))
            sizes = batch.ids.str.len().to_numpy()
            starts = np.cumsum(sizes) - sizes
            for name, at, size in zip(batch.list.tolist(), starts.tolist(), sizes.tolist()):
                own = slice(at, at + size)
                near = np.stack(
                    [_may_be_similar((n[i], sketch[i]), (n[own], sketch[own]), percent) for i in range(at, at + size)]
                )
                near &= groups[own, None] != groups[None, own]
                edges = _forest(near) if spanning else np.argwhere(np.triu(near, 1))
                if np.count_nonzero(near) > 2 * len(edges):
                    unfinished.append(name)
                pairs = ((int(ids[at + i]), int(ids[at + j])) for i, j in edges)
                found.update((min(pair), max(pair)) for pair in pairs)
            rows = [(a, b, None) for a, b in found] + [(None, None, name) for name in unfinished]
            yield pd.DataFrame(rows, columns=["a", "b", "list"], dtype="object").astype("Int64")

    return run


def _lists(shared: DataFrame) -> DataFrame:
    """``list, ids``: the sets of each entry; entries above ``BLOCK`` are cut into pairs of blocks.

    The smallest set of an entry is left out, since `_first_pairs` holds it against all others.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    rows = shared.withColumn("blocks", blocks).withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = (
        rows.where("blocks = 1").withColumn("other", F.lit(0))
        .unionByName(rows.where("blocks > 1").withColumn("other", other))
        .select("entry", "set_id", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    )
    lists = rows.groupBy("entry", "x", "y").agg(F.sort_array(F.collect_list("set_id")).alias("ids"))
    # Similar sets share many entries: their list is compared once, not for each entry.
    return lists.where("size(ids) > 1").select("ids").distinct().select(F.xxhash64("ids").alias("list"), "ids")


def _members(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each list with the sizes, sketches and groups of its sets."""
    member = F.struct(
        F.col("set_id").alias("ids"), F.col("n_shingles").alias("sizes"), "sketch", F.col("group").alias("groups")
    )
    members = (
        lists.select("list", F.explode("ids").alias("set_id"))
        .join(nodes, "set_id")
        .groupBy("list")
        # In order of ids, so that overlapping lists have the same spanning forests.
        .agg(F.sort_array(F.collect_list(member)).alias("m"))
    )
    return members.select("list", *(F.col("m")[c].alias(c) for c in ("ids", "sizes", "sketch", "groups")))


def _similar(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar, compared on shingles from the whole texts.

    Sketches meet first, and only the sets of pairs that they allow are sent to meet.
    """
    ends = lambda of: of.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = materialize(ends(pairs).join(nodes, "set_id").select("set_id", "doc_id"), "candidate-documents")
    table = bit_table(wanted, "doc_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            batch = batch[in_table(table, batch.doc_id.to_numpy().astype(np.int64))]
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                found = [shingler.shingles(t) for t in part.text]
                yield pd.DataFrame(
                    {
                        "doc_id": part.doc_id,
                        "n_shingles": [len(s) for s in found],
                        "sketch": [parity_sketch(s, WIDE_BITS) for s in found],
                        "shingles": [s.view(np.int64) for s in found],
                    }
                )

    schema = "doc_id long, n_shingles long, sketch binary, shingles array<long>"
    candidates = materialize(docs.mapInPandas(run, schema), "candidate-sets")
    sketches = candidates.drop("shingles").join(wanted, "doc_id")
    pairs = materialize(_allowed(pairs, sketches, percent), "allowed-candidates")
    left = bit_table(ends(pairs).join(wanted, "set_id"), "doc_id")

    @F.pandas_udf("boolean")
    def is_left(ids: pd.Series) -> pd.Series:
        return pd.Series(in_table(left, ids.to_numpy().astype(np.int64)))

    sets = candidates.select("doc_id", "shingles").where(is_left("doc_id")).join(wanted, "doc_id")
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    total = F.size("of_a") + F.size("of_b")
    compared = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", both.alias("both"), total.alias("total"))
    return compared.where(F.col("both") * 100 >= (F.col("total") - F.col("both")) * percent).select("a", "b")


def similar_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups linked by a similarity of ``percent`` or more.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own included.
    """
    docs = docs.select("doc_id", text_or_empty("text").alias("text"))
    with temporary_stages(docs.sparkSession) as keep:
        return keep(_groups(docs, words, percent))


def _groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    sets = materialize(shingle_sets(docs, words, percent), "shingle-sets")
    repeated = sets.select(F.explode("repeated").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
    frequent = bit_table(repeated.where(F.col("n") >= FREQUENT), "shingle")
    nodes = materialize(
        sets.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), *(F.min(c).alias(c) for c in ("n_shingles", "sketch"))),
        "distinct-sets",
    )
    index = materialize(postings(docs, words, percent, frequent), "postings")
    counts = index.groupBy("entry").agg(F.count("*").alias("n"), F.min("set_id").alias("least")).where("n > 1")
    # Tasks may have indexed the same set each for itself.
    shared = materialize(index.join(counts, "entry").distinct(), "shared-entries")
    first = materialize(_allowed(_first_pairs(shared), nodes, percent), "first-candidates")
    links = materialize(_similar(first, docs, nodes, words, percent), "links")
    groups = materialize(connected_components(links), "groups")

    # What is left are pairs between groups: most entries hold one group only by now.
    grouped = _grouped(nodes, groups)
    others = shared.where("n > 2 and set_id <> least")
    mixed = others.join(grouped.select("set_id", "group"), "set_id").groupBy("entry")
    mixed = mixed.agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a <> b").select("entry")
    lists = materialize(_lists(others.join(mixed, "entry", "left_semi")), "mixed-lists")
    # First those that could join a list's groups, then whatever is still apart.
    for spanning in (True, False):
        compared = _members(lists, grouped).mapInPandas(_candidates(percent, spanning), "a long, b long, list long")
        compared = materialize(compared.distinct(), "compared-lists")
        rest = compared.where("list is null").select("a", "b")
        rest = materialize(rest.join(first, ["a", "b"], "left_anti"), "other-candidates")
        links = materialize(links.unionByName(_similar(rest, docs, nodes, words, percent)), "links")
        groups = materialize(connected_components(links), "groups")
        first, grouped = first.unionByName(rest), _grouped(nodes, groups)
        lists = lists.join(compared.select("list"), "list", "left_semi")
    return _with_components(sets, nodes, groups)


def _grouped(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets with the ``group`` that links have put them in; without links, their own id."""
    known = nodes.drop("doc_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    return known.withColumn("group", F.coalesce("component", "set_id")).drop("component")


def _with_components(sets: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    component: Column = F.coalesce("component", "set_id")
    known = nodes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "doc_id", component.alias("component")
    )
    first = known.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = known.join(first, "component").select("set_id", "component_id")
    return sets.join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree in 90 of 100 or more."""
    return similar_groups(read_documents(spark, data_dir), words=3, percent=90)
