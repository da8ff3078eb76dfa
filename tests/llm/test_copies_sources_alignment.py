"""Exact copies, source divergences and token alignment on small texts made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import numpy as np
import pytest

from kerbside.llm import alignment, digest_index, source_stripes
from kerbside.llm.bpe_files import tokenizer_path
from kerbside.llm.digest_index import DigestIndex, deduplicate
from kerbside.llm.fragments import Tokens, fragment
from tests.llm import plain_rules

ROWS = "doc_id bigint, text string, digest string, length int"  # the last two are not the library's


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def copies(spark, texts: list[tuple], path: str):
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in texts], ROWS)
    return deduplicate(docs, DigestIndex(spark, path, buckets=3))


def test_longest_text_stays_then_smallest_id(spark, scratch):
    texts = [(5, "a b"), (3, "ab"), (4, "a\tb"), (9, None), (8, ""), (7, " \n"), (1, "c"), (2, "a b")]
    found = {row.doc_id: row for row in copies(spark, texts, scratch).collect()}
    assert {k: row.keep_id for k, row in found.items()} == {5: 4, 3: 4, 4: 4, 9: 7, 8: 7, 7: 7, 1: 1, 2: 2}
    assert {k for k, row in found.items() if row.kept} == {4, 7, 1, 2}
    assert found[3].group_size == found[9].group_size == 3


def test_later_batches_meet_the_stored_texts(spark, scratch):
    first = rows_of(copies(spark, [(1, "a"), (2, "b"), (2, "b")], scratch))
    assert [(row[0], row[2], row[3]) for row in first] == [(1, 1, True), (2, 2, True)]
    later = copies(spark, [(3, "a longer"), (4, " a "), (5, "c")], scratch)
    assert {row.doc_id: (row.keep_id, row.kept) for row in later.collect()} == {
        3: (3, True), 4: (1, False), 5: (5, True)}
    # The same batch again, as after a crash, has the same answer and adds nothing.
    size = DigestIndex(spark, scratch).read().count()
    assert rows_of(copies(spark, [(1, "a"), (2, "b"), (2, "b")], scratch)) == first
    assert DigestIndex(spark, scratch).read().count() == size == 4
    assert copies(spark, [], scratch).count() == 0


def test_index_is_merged_without_a_shuffle(spark, scratch):
    copies(spark, [(1, "a")], scratch)
    stored = DigestIndex(spark, scratch).read()
    plan = stored.join(stored.select("digest").distinct(), "digest", "left_anti") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_copies_equal_reference_sql(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{root}/documents.parquet'")
    sql = Path(digest_index.__file__).with_suffix(".sql").read_text()
    assert rows_of(digest_index.document_copies(spark, root)) == sorted(con.sql(sql).fetchall(), key=str)


@pytest.fixture(scope="module")
def sourced() -> list[tuple]:
    pick = random.Random(2)
    words = ["sea", "Sea", "rain", "é", "É", "x-y", "don't", "a1b", "\x00z", "中文", "the", "of"]
    rows = [(" ".join(pick.choices(words, k=pick.randint(0, 9))), pick.choice(["en", "de", None, ""]),
             pick.choice(["s", "t", "U", None])) for _ in range(120)]
    return rows + rows[:9] + [(None, "fr", "s"), ("", "fr", "t"), ("alone", "it", "s"), (None, None, None)]


@pytest.mark.parametrize("held", [5, 400_000])
def test_divergences_are_exact_however_stripes_are_split(spark, sourced, monkeypatch, held):
    monkeypatch.setattr(source_stripes, "HELD_TERMS", held)
    monkeypatch.setattr(source_stripes, "PART_TERMS", held)
    docs = spark.createDataFrame([(*row, "t") for row in sourced],
                                 "text string, lang string, source string, term string")
    assert rows_of(source_stripes.source_divergences(docs, 3)) == sorted(
        plain_rules.source_divergences(sourced, 3), key=str)
    assert source_stripes.source_divergences(docs.limit(0)).count() == 0


def test_shares_of_very_frequent_terms_are_exact():
    uses, total, terms = 3 * 10 ** 15 + 7, 8 * 10 ** 15 + 1, 10 ** 6
    assert source_stripes.share(np.array([uses]), np.int64(total), terms)[0] == \
        1 + 10 ** 9 * (uses + 2) // (total + 2 * terms)


@pytest.fixture(scope="module")
def aligned_texts() -> list[str | None]:
    pick = random.Random(1)
    parts = ["a", " ", "é", "中", "\n", "the ", "😀", "  ", "7", "!", "rain "]
    made = ["".join(pick.choices(parts, k=pick.randint(1, 200))) for _ in range(60)]
    return [None, "", " ", "a  b", "  lead", "tail  ", "a \n\nb", "x▁y", "<|endoftext|> </s>", "x" * 900,
            "　x 　 y", "a\xa0 b", "a b " * 200, "a b " * 200, *made]


@pytest.mark.parametrize("range_bytes", [alignment.RANGE_BYTES, 41])
@pytest.mark.parametrize("common_share", [alignment.COMMON_SHARE, 0.01])
def test_alignment_equals_plain_rule(spark, aligned_texts, monkeypatch, range_bytes, common_share):
    monkeypatch.setattr(alignment, "COMMON_SHARE", common_share)
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(aligned_texts)],
                                 "doc_id bigint, text string, pair int")
    assert sorted(map(tuple, alignment.align_tokens(docs, *files, range_bytes).collect())) == \
        plain_rules.alignments(aligned_texts, *files)
    assert alignment.align_tokens(docs.limit(0), *files).count() == 0


def test_fragments_combine_in_any_order():
    pick = np.random.default_rng(4)
    for _ in range(100):
        size = int(pick.integers(5, 60))
        ends = [np.append(np.flatnonzero(pick.random(size) < 0.4) + 1, size + 1) for _ in range(2)]
        tokens = Tokens(*(pick.integers(0, 5, len(own)) for own in ends))

        def part(low, high):
            at = [slice(*np.searchsorted(own, [low, high], "right")) for own in ends]
            return fragment(Tokens(*(ids[own] for ids, own in zip(tokens, at))),
                            *(own[rows] for own, rows in zip(ends, at)), low == 0)

        cuts = [0, *sorted(pick.integers(1, size + 1, 3).tolist()), size + 1]
        a, b, c, d = (part(*cut) for cut in zip(cuts, cuts[1:]))
        for total in (((a + b) + c) + d, a + (b + (c + d)), (a + b) + (c + d)):
            found, whole = total.whole(), part(0, size + 1).whole()
            assert found[:4] == whole[:4]
            assert all((x == y).all() for x, y in zip(found[4:], whole[4:]))
