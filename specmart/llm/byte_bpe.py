"""Byte-level BPE encoding and decoding with padded numpy matrices.

A text is cut into pieces by the vocabulary's split pattern.  The distinct
pieces of a batch are grouped by length into padded matrices of token ids.  In
each round every row merges its leftmost pair of lowest rank, found through a
hashed pair table; the row then closes the gap, finished rows leave the matrix,
and the matrix is one column narrower.

Defined results: a null or empty text has no tokens; ids never include special
tokens, whose strings are ordinary text; decoding returns exactly the UTF-8
bytes of the text.  Further columns of the input are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from specmart.llm.common import DOCS_AT_ONCE, read_documents, text_or_empty, tokenizer_file

# The split pattern that belongs to the vocabulary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NO_MERGE = np.int32(2**31 - 1)
# Upper widths of the padded matrices; longer pieces take `merge_long`.
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
CLASS_OF_LENGTH = [next(w for w in WIDTHS if n <= w) for n in range(WIDTHS[-1] + 1)]
# Encoded pieces remembered between batches of one task.
REMEMBERED_PIECES = 500_000


class PairTable:
    """Ranks of mergeable id pairs in an open-addressing hash table."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        keys = np.array([p[0] for p in pairs], dtype=np.uint64)
        values = np.array([p[1] for p in pairs], dtype=np.int32)
        self.bits = max(4, int(np.ceil(np.log2(4 * len(pairs) + 1))))
        self.mask = np.uint64((1 << self.bits) - 1)
        # No pair has the key 2**64 - 1, which marks a free slot.
        self.keys = np.full(1 << self.bits, np.uint64(2**64 - 1), dtype=np.uint64)
        self.ranks = np.full(1 << self.bits, NO_MERGE, dtype=np.int32)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == np.uint64(2**64 - 1)
            _, first = np.unique(slots, return_index=True)
            place = np.zeros(len(keys), dtype=bool)
            place[first] = True
            place &= free
            self.keys[slots[place]], self.ranks[slots[place]] = keys[place], values[place]
            keys, values = keys[~place], values[~place]
            slots = (slots[~place] + np.uint64(1)) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NO_MERGE`` where the pair is unknown or padded (-1)."""
        keys = left.astype(np.uint64) << np.uint64(32) | (right.astype(np.uint64) & np.uint64(0xFFFFFFFF))
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], NO_MERGE)
        open_ = np.nonzero((found != keys) & (found != np.uint64(2**64 - 1)))
        while len(open_[0]):
            slots[open_] = (slots[open_] + np.uint64(1)) & self.mask
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[tuple(i[hit] for i in open_)] = self.ranks[slots[open_]][hit]
            more = ~hit & (found != np.uint64(2**64 - 1))
            open_ = tuple(i[more] for i in open_)
        out[(left < 0) | (right < 0)] = NO_MERGE
        return out


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.table = PairTable(self.ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, tuple[int, ...]] = {}

    def merge_rows(self, ids: np.ndarray, lengths: np.ndarray) -> list[tuple[int, ...]]:
        """Merge every padded row to the end; a round costs each live row one id."""
        out: list = [None] * len(ids)
        rows = np.arange(len(ids))
        ranks = self.table.lookup(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NO_MERGE
            if done.any():
                for row, n, merged in zip(rows[done], lengths[done], ids[done].tolist()):
                    out[row] = tuple(merged[:n])
                live = ~done
                rows, lengths, ids, ranks, at, best = (
                    x[live] for x in (rows, lengths, ids, ranks, at, best)
                )
                if not len(rows):
                    break
            each = np.arange(len(rows))
            ids[each, at] = best
            width = ids.shape[1] - 1
            columns = np.arange(width)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            lengths = lengths - 1
            if width == 1:
                ranks = np.full((len(rows), 1), NO_MERGE, dtype=np.int32)
                continue
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns > at[:, None]), axis=1)
            # Only the pairs that touch the merged id have a new rank.
            for left, touched in ((at - 1, at > 0), (at, at < width - 1)):
                r, c = each[touched], left[touched]
                ranks[r, c] = self.table.lookup(ids[r, c], ids[r, c + 1])
        return out

    def merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same merges for one very long piece, with a heap of pairs.

        A row of n bytes costs the matrix n rounds of n columns; the heap keeps
        a text without any break at n log n.
        """
        ids = [int(self.byte_ids[b]) for b in piece]
        after = [*range(1, len(ids)), -1]
        before = list(range(-1, len(ids) - 1))
        rank = lambda a, b: self.ranks.get(self.token_bytes[ids[a]] + self.token_bytes[ids[b]])
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (r := rank(i, i + 1)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j] = r, -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (new := rank(a, b)) is not None:
                    heapq.heappush(heap, (new, a, ids[a], ids[b]))
        return tuple(i for i in ids if i >= 0)

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not known yet, one padded matrix per length class."""
        classes: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if len(raw) <= WIDTHS[-1]:
                classes.setdefault(CLASS_OF_LENGTH[len(raw)], []).append((piece, raw))
            else:
                self.known[piece] = self.merge_long(raw)
        for width, members in classes.items():
            for at in range(0, len(members), step := max(1, 500_000 // width)):
                part = members[at : at + step]
                lengths = np.array([len(raw) for _, raw in part])
                flat = np.frombuffer(b"".join(raw.ljust(width, b"\0") for _, raw in part), np.uint8)
                ids = self.byte_ids[flat].reshape(-1, width)
                ids[np.arange(width) >= lengths[:, None]] = -1
                self.known.update(zip((p for p, _ in part), self.merge_rows(ids, lengths)))

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        split = [self.split(text) for text in texts]
        pieces_here = set(chain.from_iterable(split))
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        self.learn(list(pieces_here - self.known.keys()))
        return [list(chain.from_iterable(map(self.known.__getitem__, pieces))) for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids array<int>``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.iloc[at : at + DOCS_AT_ONCE]
                yield pd.DataFrame({"doc_id": part.doc_id, "ids": bpe.encode_batch(list(part.text))})

    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInPandas(run, "doc_id long, ids array<int>")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text, decode the ids again and return digests of both.

    ``ids_sha256`` covers the decimal ids joined by one space,
    ``decoded_sha256`` the decoded bytes.  The ids themselves stay in the task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(vocabulary)
        decimal = {rank: str(rank) for rank in bpe.token_bytes}
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.iloc[at : at + DOCS_AT_ONCE]
                encoded = bpe.encode_batch(list(part.text))
                yield pd.DataFrame(
                    {
                        "doc_id": part.doc_id,
                        "n_tokens": [len(ids) for ids in encoded],
                        "ids_sha256": [
                            hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest()
                            for ids in encoded
                        ],
                        "decoded_sha256": [hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in encoded],
                    }
                )

    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the whole corpus through the 50k byte-level vocabulary."""
    return token_digests(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"))
