"""What the pipeline's last stage hands to a training run."""

from __future__ import annotations

import hashlib

from tokenizers import Tokenizer

import corpus_pipeline
from kerbside.llm.bpe_files import tokenizer_path

DOCS = "doc_id bigint, text string, ids string"


def test_ids_are_those_of_the_texts(spark):
    texts = ["The bins are full.", "", None, "Ünder the  bridge\n" * 500, "The bins are full."]
    docs = spark.createDataFrame([(k, text, "other") for k, text in enumerate(texts)], DOCS)
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    found = corpus_pipeline.encoded(spark, docs, "").collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(row.ids)
        text = library.decode(row.ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_no_documents(spark):
    assert corpus_pipeline.encoded(spark, spark.createDataFrame([], DOCS), "").count() == 0
