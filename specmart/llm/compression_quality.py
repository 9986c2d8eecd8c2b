"""Text quality from compressed sizes under a good and a bad dictionary.

Two zstandard dictionaries hold labelled text of either quality.  A text that
compresses better beside the good dictionary resembles good text.  Its bytes are
compressed in blocks, so that a long text is measured against the dictionaries
rather than against itself, and the difference of the two sizes, divided by the
length, becomes a probability through a logistic curve fitted on labelled rows
that no dictionary holds.

Defined results: a null or empty text has difference 0 and scores what the curve
gives there; null labels are ignored; with labels of one kind only, every score
is that kind's share (1 or 0), and without labels 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from specmart.llm.common import DOCS_AT_ONCE, read_documents, text_or_empty
from specmart.session import materialize, temporary_stages
from specmart.sources.feed import read_table

BLOCK_BYTES = 512
DICTIONARY_BYTES = 32_768
LEVEL = 3
# Texts scored lower are predicted bad.
LEAST_GOOD = 0.5
# Labelled rows that the model is fitted on, per label.  Half of them fill the
# dictionaries, with this many blocks from anywhere in their texts; the whole texts of
# the others fit the curve.
LABELLED_ROWS = 1_500
DICTIONARY_BLOCKS = 8_000


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float


class Scorer:
    """A model made ready inside one task."""

    def __init__(self, model: QualityModel):
        self.model = model
        self.compress = [
            zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(d), write_content_size=False,
                                     write_dict_id=False).compress
            for d in (model.good, model.bad)
        ]

    def difference(self, text: str) -> float:
        """(size beside bad - size beside good) / length, over all blocks."""
        if not text:
            return 0.0
        good, bad = self.compress
        saved = 0
        for block in _blocks(text):
            saved += len(bad(block)) - len(good(block))
        return saved / len(text.encode())

    def scores(self, texts: list[str]) -> np.ndarray:
        x = np.array([self.difference(t) for t in texts], dtype=float)
        return _logistic(self.model.slope * x + self.model.offset)


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    data = zstandard.ZstdCompressionDict(content)
    data.precompute_compress(level=LEVEL)
    return data


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _blocks(text: str) -> list[bytes]:
    raw = text.encode()
    return [raw[at : at + BLOCK_BYTES] for at in range(0, len(raw), BLOCK_BYTES)]


def _dictionary_content(blocks: list[bytes]) -> bytes:
    """A dictionary trained on the blocks; their plain bytes when they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join([b"", *blocks])[-DICTIONARY_BYTES:].rjust(8)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature by Newton steps, classes weighted equally."""
    scale = float(np.abs(x).max()) or 1.0
    design = np.column_stack([x / scale, np.ones(len(x))])
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    beta = np.zeros(2)
    for _ in range(50):
        p = _logistic(design @ beta)
        gradient = design.T @ (weight * (y - p)) - 1e-4 * beta
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-4 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return beta[0] / scale, beta[1]


def _chosen(rows: DataFrame, label: int) -> DataFrame:
    """At most ``LABELLED_ROWS`` rows of a label, chosen by a hash of the id."""
    return rows.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)


def _dictionary_of(sample: DataFrame, label: int) -> bytes:
    """A dictionary from blocks chosen by hash out of all blocks of a label's texts."""
    pieces = F.regexp_extract_all("text", F.lit(f"(?s)(.{{1,{BLOCK_BYTES}}})"), F.lit(1))
    blocks = sample.where(F.col("quality") == label).select("doc_id", F.posexplode(pieces).alias("at", "block"))
    rows = blocks.orderBy(F.xxhash64("doc_id", "at"), "doc_id", "at").limit(DICTIONARY_BLOCKS).collect()
    return _dictionary_content([part for row in rows for part in _blocks(row.block)])


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on rows of ``doc_id, text, quality`` (1 good, 0 bad).

    At most ``LABELLED_ROWS`` rows of each label are used, and any part of their texts.
    """
    rows = labelled.select("doc_id", text_or_empty("text").alias("text"), F.col("quality").cast("int").alias("quality"))
    with temporary_stages(rows.sparkSession):
        sample = materialize(_chosen(rows, 0).unionByName(_chosen(rows, 1)), "labelled-sample")
        place = F.row_number().over(Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id"))
        places = sample.select("doc_id", "quality", (place % 2).alias("half")).toPandas()
        if places.quality.nunique() < 2:
            share = float(places.quality.iloc[0]) if len(places) else 0.5
            return QualityModel(b" " * 8, b" " * 8, 0.0, (share - 0.5) * 60)
        # Ids of a bounded sample: the rows that fill the dictionaries, and those that fit the curve.
        first = places.doc_id[places.half == 1].tolist()
        fills = F.col("doc_id").isin(first)
        model = QualityModel(_dictionary_of(sample.where(fills), 1), _dictionary_of(sample.where(fills), 0), 1.0, 0.0)

        def differences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            scorer = Scorer(model)
            for batch in batches:
                yield pd.DataFrame({"x": [scorer.difference(t) for t in batch.text], "quality": batch.quality})

        held = sample.where(~fills) if (places.half == 0).any() else sample
        measured = held.mapInPandas(differences, "x double, quality int").toPandas().sort_values(["quality", "x"])
    model.slope, model.offset = _fit_curve(measured.x.to_numpy(), measured.quality.to_numpy())
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` and ``quality_score`` (0 to 1) from the whole text."""
    schema = StructType([*docs.schema.fields, StructField("quality_score", DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.iloc[at : at + DOCS_AT_ONCE]
                scores = scorer.scores([t or "" for t in part.text])
                yield part.assign(quality_score=scores)

    return docs.mapInPandas(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows kept out of every fit: a checksum of the id leaves remainder 1 by 3."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled documents that `fit_quality` uses: ``doc_id, text, quality``.

    They are chosen by id alone, so that texts are never shuffled to meet their labels.
    """
    known = docs.select("doc_id").join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    good, bad = _chosen(known, 1), _chosen(known, 0)
    # At most ``LABELLED_ROWS`` ids of each label, so they are broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(good.unionByName(bad).distinct()), "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole corpus, learned from rows outside the held-out third."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = score_quality(docs, fit_quality(labelled_sample(docs, labels)))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= LEAST_GOOD).cast("int").alias("predicted"),
    )
