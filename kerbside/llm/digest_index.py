"""Removal of exact copies against a stored index of all texts seen so far.

The index is a bucketed table of text digests: each bucket holds the digests of
one hash value, sorted. A new batch of documents is shuffled once to the same
buckets and merged with them, so the index itself is never shuffled, however
long it has grown; digests that it lacks are appended. All steps are DataFrame
expressions.
"""

from __future__ import annotations

from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.session import job_dir, materialize
from kerbside.sources import store
from kerbside.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A text held by more than this share of a batch's rows is joined apart from the others.
# At most as many texts as its inverse can reach it, so their rows may be broadcast.
COMMON_SHARE = 1 / 1_000


class DigestIndex:
    """Digests of known texts, each with the id of the document that stays for it.

    ``buckets`` counts when the index is first written; later the stored number
    holds. Choose it so that a bucket of the grown index fits a task's memory.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        layout = store.read_latest(spark, f"{path}/layout")
        if layout is None:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            store.write_version(spark.range(1).select(F.lit(buckets).alias("buckets")), f"{path}/layout")
        else:
            buckets = layout.first().buckets
        self.buckets = buckets
        self.table = f"digests_{uuid5(NAMESPACE_URL, path).hex}"
        spark.sql(f"""create table if not exists {self.table} (digest binary, keep_id bigint)
                      using parquet clustered by (digest) sorted by (digest) into {buckets} buckets
                      location '{path}/digests'""")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        """Add ``digest`` and ``keep_id`` of new texts, one file for each bucket."""
        (rows.select("digest", "keep_id").repartition(self.buckets, "digest")
         .write.insertInto(self.table))


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Which document stays for each text of ``docs``; texts new to ``index`` are added to it.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Texts
    that differ in white space only are equal. For a text that the index
    knows, the document stays that it names. For a new one the longest text
    stays as given, of equally long ones that of the smallest id; a null id
    comes last. ``group_size`` counts the batch's rows with the text. Rows
    that repeat both id and text give one row. An empty table gives no rows.

    A batch that is given again, as after a crash, gets the same answer: the
    index then names the documents that stayed the first time.
    """
    text = F.col("text")
    rows = materialize(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                    F.coalesce(F.length(text), F.lit(0)).alias("length"),
                    F.unhex(F.sha2(normalised(text), 256)).alias("digest"))
        .groupBy("digest", "doc_id").agg(F.max("length").alias("length"), F.count("*").alias("copies")),
        "text_digests")
    first = F.struct("length", F.col("doc_id").isNotNull(), -F.col("doc_id"))
    groups = materialize(
        rows.groupBy("digest").agg(F.max_by("doc_id", first).alias("keep_id"),
                                   F.sum("copies").alias("group_size")), "text_groups")
    index.append(groups.join(index.read().hint("merge"), "digest", "left_anti"))

    known = materialize(groups.drop("keep_id").join(index.read().hint("merge"), "digest"), "known_texts")
    total = rows.agg(F.sum("copies")).first()[0] or 0
    common = F.broadcast(known.where(F.col("group_size") > COMMON_SHARE * total))
    placed = rows.join(common, "digest").unionByName(
        rows.join(common, "digest", "left_anti").join(known.hint("merge"), "digest"))
    return placed.select("doc_id", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Exact copies among all documents; a named run continues with its stored index."""
    index = DigestIndex(spark, job_dir(spark, "digest_index", run))
    return deduplicate(read_table(spark, root, "documents"), index)
