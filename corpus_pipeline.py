"""From raw documents to training text: five stages, each on all that the one before kept.

A stage takes (spark, docs, folder of tables) and returns a DataFrame with
the columns of ``documents``; the last returns what it encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import decontamination, ngram_join, quality, repeated_strings, streaming_bpe
from kerbside.llm.bpe_files import tokenizer_path
from kerbside.session import materialize
from kerbside.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose grade, learnt from the labels, is probably good."""
    return quality.select_documents(docs, quality.fit_on_labels(docs, read_table(spark, root, "labels")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document of smallest id from each group of near duplicates.

    Rows are told apart by their content, as a batch loaded twice repeats ids
    and different texts may share one.
    """
    row = "row_hash"
    while row in docs.columns:
        row += "_"
    rows = docs.withColumn(row, F.xxhash64(*docs.columns))
    groups = ngram_join.jaccard_groups(rows.select(F.col(row).alias("doc_id"), "text"))
    ids = rows.select(row, "doc_id").distinct()
    kept = (groups.select(F.col("doc_id").alias(row), "component_id").distinct().join(ids, row)
            .groupBy("component_id").agg(F.min(F.struct("doc_id", row)).alias("first"))
            .select(f"first.{row}"))
    return rows.dropDuplicates([row]).join(kept, row, "left_semi").select(docs.columns)


def without_repeated_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with long strings kept only where they first occur.

    A column ``n_chars``, where there is one, follows the text.
    """
    kept = repeated_strings.without_repeats(docs)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_passages(docs, read_table(spark, root, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document to train on, with digests of them and of the text they give back."""
    return streaming_bpe.encode_and_decode(docs, tokenizer_path("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("repeated_text", without_repeated_text),
    ("benchmarks", without_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
