"""Groups of texts linked by the overlap of their n-gram sets, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import ngram_join


def roots(count: int, linked) -> list[int]:
    """The smallest number that links lead to, for each of ``count`` things."""
    root = list(range(count))
    for _ in range(count):
        for a in range(count):
            for b in range(a):
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_links_within_a_block_equal_all_pairs():
    pick = np.random.default_rng(5)
    for _ in range(60):
        sets = [np.unique(pick.integers(0, 14, pick.integers(0, 12))).astype(np.uint64) for _ in range(12)]
        found = ngram_join.linked_groups(np.arange(12), sets, lambda row, others, both: both >= 4)
        own = dict(zip(*(column.to_pylist() for column in found.columns)))
        assert [own.get(k, k) for k in range(12)] == roots(
            12, lambda a, b: len(np.intersect1d(sets[a], sets[b])) >= 4)


@pytest.mark.parametrize("rows", [ngram_join.BLOCK_ROWS, 3])
def test_texts_near_the_bound_equal_all_pairs(spark, monkeypatch, rows):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", rows)
    pick = random.Random(6)
    texts = []
    for base in range(12):  # made-up words; each change removes up to three of about 60 shingles
        words = [f"w{base}x{k}" for k in range(62)]
        for _ in range(6):
            own = list(words)
            for at in pick.sample(range(62), pick.randint(0, 2)):
                own[at] = "new%d" % pick.randint(0, 10 ** 9)
            texts.append(" ".join(own))
    sets = [{tuple(text.split()[k:k + 3]) for k in range(60)} for text in texts]
    found = ngram_join.jaccard_groups(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 90, 3).collect()
    expected = roots(len(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]))
    assert {row.doc_id: row.component_id for row in found} == dict(enumerate(expected))


def test_a_shared_phrase_ties_no_texts_of_other_sizes():
    long = np.arange(1, 41, dtype=np.uint64)
    sets = [long[:2], long[:10], long[:9], long, np.append(long[:37], np.uint64(99))]
    rows = pa.table({"doc_id": range(5), "n_shingles": [len(own) for own in sets],
                     "hashes": [own[:ngram_join.SKETCH].tobytes() for own in sets]})
    found = ngram_join._loose_links(90)(rows)
    assert dict(zip(*(column.to_pylist() for column in found.columns))) == {1: 1, 2: 1, 3: 3, 4: 3}
