"""Steps of the similarity join, and the batches that text jobs receive."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from specmart.llm.common import BATCH_DOCS
from specmart.llm.shingle_join import SKETCH_BITS, _candidates, parity_sketch, shingle_sets


class Batches:
    """Stands in for a table and runs a task's function on given batches."""

    def __init__(self, *batches: pd.DataFrame):
        self.batches = batches

    def mapInPandas(self, run, schema):
        return pd.concat(run(iter(self.batches)))


def test_only_lists_with_pairs_left_are_compared_again():
    near = np.arange(100, dtype=np.uint64)
    sketches = [parity_sketch(s, SKETCH_BITS) for s in (near, near[:-1], near[1:], near + np.uint64(500))]
    rows = [(7, [0, 1, 2]), (8, [0, 1]), (9, [0, 3])]
    lists = pd.DataFrame(
        {
            "list": [name for name, _ in rows],
            "ids": [np.array(m) for _, m in rows],
            "sizes": [np.full(len(m), 100) for _, m in rows],
            "sketch": [[sketches[i] for i in m] for _, m in rows],
            "groups": [np.array(m) for _, m in rows],
        }
    )
    found = pd.concat(_candidates(90, True)(iter([lists])))
    assert set(found.a.dropna()) == {0} and set(found.b.dropna()) == {1, 2}
    assert found.list.dropna().tolist() == [7]


def test_repeated_shingles_are_found_across_batches():
    texts = ["one two three four five", "one two three four six"]
    apart = shingle_sets(Batches(*(pd.DataFrame({"doc_id": [i], "text": [t]}) for i, t in enumerate(texts))), 3, 50)
    together = shingle_sets(Batches(pd.DataFrame({"doc_id": [0, 1], "text": texts})), 3, 50)
    assert sum(map(len, apart.repeated)) > 0
    assert [r.tolist() for r in apart.repeated] == [r.tolist() for r in together.repeated]


def test_a_task_without_documents_gives_no_rows():
    nothing = pd.DataFrame({"doc_id": [0], "text": ["one two three"]}).iloc[:0]
    first = pd.DataFrame({"doc_id": [1], "text": ["one two three"]})
    assert shingle_sets(Batches(nothing, first), 3, 90).doc_id.tolist() == [1]
    with pytest.raises(ValueError, match="No objects"):
        shingle_sets(Batches(nothing), 3, 90)


def test_stages_hand_texts_over_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    docs = spark.range(3 * BATCH_DOCS, numPartitions=1).selectExpr("id doc_id", "'text' text", "4L n_chars")
    try:
        corpus_pipeline.redact_secrets(spark, docs, "")
        sizes = docs.select("doc_id").mapInPandas(
            lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long"
        )
        assert max(r.n for r in sizes.collect()) <= BATCH_DOCS
    finally:
        spark.conf.set(name, before)
