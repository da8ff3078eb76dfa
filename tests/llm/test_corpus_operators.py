"""Corpus operators against plain statements of their rules, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kerbside.llm import (
    decontamination,
    near_vectors,
    ngram_join,
    quality,
    streaming_bpe,
    token_counts,
    token_files,
)
from kerbside.llm.bpe_files import tokenizer_path

ODD_TEXTS = [None, "", " ", "a  b", "a\n\n b", "x<|endoftext|>y", "Ünï 中文 😀", "aaaa" * 500,
             "ab" * 900, "don't 123 !!", "tab\tand\x1cseparator", "trailing "]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(5)
    words = ["the", "The", "of", "sea,", "rain.", "é", "7", "\n", "", "!!"]
    return ODD_TEXTS + [" ".join(pick.choices(words, k=pick.randint(0, 60))) for _ in range(60)]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_token_counts_equal_the_library(spark, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = {row.doc_id: row.n_tokens for row in
             token_counts.count_tokens(documents(spark, texts), path).collect()}
    assert found == {k: len(library.encode(text or "", add_special_tokens=False).ids)
                     for k, text in enumerate(texts)}


def test_streamed_tokens_equal_whole_word_merging():
    pick = random.Random(3)
    for _ in range(300):
        tokens, merges = list("abc"), []
        for _ in range(pick.randint(1, 12)):
            pair = (pick.choice(tokens), pick.choice(tokens))
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        machine = streaming_bpe.MergeTransducer(merges)
        word = "".join(pick.choices("abc", k=pick.randint(1, 300)))
        assert list(machine.stream(word)) == machine._merge(list(word))


def test_encoding_and_decoding_equal_the_library(spark, texts):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for row in streaming_bpe.encode_and_decode(documents(spark, texts), path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == digest(" ".join(map(str, ids)))
        assert row.decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))


def test_letters_are_those_of_the_library():
    every = [chr(k) for k in range(0x40000) if not 0xD800 <= k < 0xE000]
    lines = [" ".join(f"a{c}1{c}!{c}" for c in every[k:k + 32]) for k in range(0, len(every), 32)]
    words, letters = tokenizer_path("word_bpe_49k.json"), tokenizer_path("byte_bpe_50k.json")
    expected = Tokenizer.from_file(words).encode_batch(lines, add_special_tokens=False)
    found = streaming_bpe.WordEncoder(words).ids(lines)
    assert all(ids.tolist() == own.ids for ids, own in zip(found, expected, strict=True))
    expected = Tokenizer.from_file(letters).encode_batch(lines, add_special_tokens=False)
    assert token_counts.TokenCounter(letters).counts(lines) == [len(own.ids) for own in expected]


def test_packed_ids_come_back():
    pick = np.random.default_rng(1)
    for size in (0, 1, 511, 512, 513, 3000):
        bits = pick.integers(1, 65, size=size).astype(np.uint64)
        ids = pick.integers(0, 2**64, size=size, dtype=np.uint64) >> (np.uint64(64) - bits)
        words, lanes = token_files.pack_ids(ids)
        assert (token_files.unpack_ids(words, lanes, size) == ids).all()


def test_passages_equal_brute_force():
    pick = random.Random(2)
    words = ["a", "b", "ab", "é", "c1"]
    for _ in range(50):
        items = [(str(k), " ".join(pick.choices(words, k=pick.choice([0, 1, 3, 12])))) for k in range(3)]
        texts = [". ".join(pick.choices(words, k=pick.randint(0, 60))) for _ in range(10)] + [None]
        search = decontamination.PassageSearch(items)
        found = Counter()
        for start, hits in search.slices(texts):
            found.update((int(start + t), int(f)) for t, f in zip(hits.text, hits.first))
        wanted = set()
        for k, text in enumerate(texts):
            own = decontamination.words_of(text)
            for _, item in items:
                parts = decontamination.words_of(item)
                for at in range(max(len(parts) - 10, 0) + 1) if parts else ():
                    window = parts[at:at + 10]
                    wanted |= {(k, j) for j in range(len(own)) if own[j:j + len(window)] == window}
        assert set(found) == wanted


def test_passages_of_items_without_id_are_found(spark):
    benchmark = spark.createDataFrame([(None, "one two three"), (7, "four five")], "item_id bigint, text string")
    docs = documents(spark, ["say one two three", "four five one two three", "six"])
    found = {row.doc_id: (len(row.spans), row["items"]) for row in
             decontamination.find_passages(docs, benchmark).collect()}
    assert found == {0: (1, []), 1: (1, ["7"]), 2: (0, [])}
    assert [row.doc_id for row in decontamination.without_passages(docs, benchmark).collect()] == [2]


def test_few_labels_tell_toxic_texts_from_good_ones(spark):
    pick = random.Random(8)
    words = [f"w{k}" for k in range(60)]
    insults = ["blorg", "snivet", "drabble"]  # made up, each in a third of the toxic texts

    def text(*more):
        return " ".join(pick.choices(words, k=20) + list(more))

    rows = [(0, text(insults[k % 3])) for k in range(15)] + [(1, text("buy")) for _ in range(15)]
    rows += [(2, text()) for _ in range(70)]
    model = quality.fit_grades(spark.createDataFrame(rows, "grade int, text string"))
    new = documents(spark, [text(insults[k % 3]) for k in range(30)] + [text() for _ in range(30)])
    kept = [row.doc_id for row in quality.grade_documents(new, model).where("kept").collect()]
    assert sum(k < 30 for k in kept) <= 3 and sum(k >= 30 for k in kept) >= 27


def test_similar_documents_form_groups(spark):
    words = [f"w{k}" for k in range(200)]
    near = words[:100] + ["other"] + words[101:]
    texts = [" ".join(words), " ".join(near), " ".join(words).upper(), "one two", "ONE  two", None, ""]
    rows = ngram_join.jaccard_groups(documents(spark, texts), percent=90, width=3).collect()
    assert {row.doc_id: row.component_id for row in rows} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5, 6: 6}


def test_one_row_of_each_group_stays(spark):
    words = [f"w{k}" for k in range(200)]
    one, near, other = " ".join(words), " ".join(words[:150] + ["x"] + words[151:]), " ".join(words[::-1])
    # Made up: a row loaded twice, a near copy of it, and an unrelated text under the near copy's id.
    rows = [(1, one, "a"), (1, one, "a"), (1, one, "b"), (2, near, "a"), (2, other, "a"), (3, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted((row.doc_id, row.text or "") for row in kept) == [(1, one), (2, other), (3, "")]


def test_similar_vectors_form_groups_within_a_label(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [2.0, 0.1], 1), (2, [1.0, 0.0], 1), (3, [1.0, 0.0], 2),
            (4, None, 1), (5, [0.0, 0.0], 1), (6, [float("nan"), 1.0], 1), (7, [0.0, 1.0], None)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {row.vec_id: (row.n_links, row.component_id) for row in
             near_vectors.link_vectors(table).collect()}
    assert found == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3), 4: (0, 4), 5: (0, 5), 6: (0, 6),
                     7: (0, 7)}


@pytest.mark.parametrize(("rows_per_squared_cells", "block_rows"), [(200, 2_048), (2, 16)])
def test_vector_groups_equal_all_pairs(spark, monkeypatch, rows_per_squared_cells, block_rows):
    monkeypatch.setattr(near_vectors, "ROWS_PER_SQUARED_CELLS", rows_per_squared_cells)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block_rows)
    pick = np.random.default_rng(9)
    centres = pick.normal(size=(30, 8))
    vectors = centres[pick.integers(0, 30, 240)] + pick.normal(size=(240, 8)) * 0.12
    vectors[:20] = vectors[20:40]
    vectors = vectors.astype(np.float32).astype(float)
    ids = [k // 2 if k < 10 else k for k in range(240)]  # made up: five ids belong to two vectors each
    rows = [(i, vector.tolist(), 1) for i, vector in zip(ids, vectors)] + [(0, None, 1), (0, None, 1)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    root = np.array(ids)
    for _ in range(240):
        root = np.where(linked, root[None], 240).min(axis=1)
    expected = sorted([*zip(ids, (linked.sum(axis=1) - 1).tolist(), root.tolist()), (0, 0, 0), (0, 0, 0)])
    found = near_vectors.link_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()
    assert sorted((row.vec_id, row.n_links, row.component_id) for row in found) == expected


def test_token_files_give_back_the_ids_of_the_library(spark, texts, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    files = str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, texts), path, 2, files)
    found = {row.doc_id: row for row in token_files.read_token_documents(spark, files).collect()}
    start = 0
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (found[k].start, found[k].n_tokens, found[k].ids_crc32) == (start, len(ids), crc)
        start += len(ids)
    assert len(found) == len(texts)


def test_grades_without_fitting_labels_keep_nothing(spark):
    docs = documents(spark, ["good words here", "bad words there", None])
    for labels in ([], [(0, 0, 1), (1, 0, 0)]):  # none at all, and no good one
        rated = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
        model = quality.fit_on_labels(docs, rated)
        found = quality.grade_documents(docs, model).collect()
        assert [row.kept for row in found] == [False] * 3
        assert quality.select_documents(docs, model).count() == 0
