"""Reading JSON documents that are one long array of objects, several tasks to a document.

Spark reads such a document whole, in one task. Here the text is cut behind
every closing brace, which any block of a file can do on its own. Whether a
brace ended an object or stood inside a string follows from the number of
quotes before it, a running sum over the blocks. Only then are the objects
parsed, each for itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.json_text import is_json
from kerbside.operators.scan import running_aggregate
from kerbside.session import materialize

_SPACE = r"[ \t\r\n]*"
_OBJECT = rf"(?s)^{_SPACE}([\[,]){_SPACE}(\{{.*)\z"
_END = rf"^{_SPACE}\]{_SPACE}\z"
_EMPTY = rf"^{_SPACE}\[{_SPACE}\]{_SPACE}\z"
BROKEN = "_broken"


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What lies between closing braces, with the number of the object it belongs to."""
    text = materialize(
        spark.read.option("lineSep", "}").text(path).select(
            F.col("_metadata.file_path").alias("document"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"), "value"), "document_pieces")
    unescaped = F.regexp_replace("value", r"(?s)\\.", "")
    quotes = F.length(unescaped) - F.length(F.replace(unescaped, F.lit('"'), F.lit("")))
    text = running_aggregate(text.withColumn("quotes", quotes.cast("bigint")), ["document"], "block",
                             ["place"], [("quotes_so_far", "sum", "quotes")])
    ends = F.when(F.col("quotes_so_far") % 2 == 0, 1).otherwise(0).cast("bigint")
    return running_aggregate(text.withColumn("ends", ends), ["document"], "block", ["place"],
                             [("object_no", "sum", "ends")], inclusive=False)


def read_json_arrays(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """Objects of all sound documents under ``path``, and (document, reason) of the others.

    Each file is one document: an array of objects that hold no other objects.
    A file of no bytes is none.
    White space may stand wherever JSON allows it. A document that is not such
    an array, or holds a value that does not fit ``schema``, gives no objects.
    Members that an object lacks are null; members beyond ``schema`` are not read.
    """
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("block", "place", "value"))),
                           lambda piece: piece["value"])
    cut = _pieces(spark, path).groupBy("document", "object_no").agg(
        F.array_join(in_order, "}").alias("text"))
    first = F.col("object_no") == 0
    is_end = F.col("text").rlike(_END) & ~first | F.col("text").rlike(_EMPTY) & first
    opens = F.regexp_extract("text", _OBJECT, 1) == F.when(first, "[").otherwise(",")
    item = F.when(opens, F.concat(F.regexp_extract("text", _OBJECT, 2), F.lit("}")))
    record = F.from_json("item", f"{schema}, {BROKEN} string", {"columnNameOfCorruptRecord": BROKEN})
    objects = materialize(
        cut.select("document", "object_no", is_end.alias("is_end"), item.alias("item"))
        .withColumn("sound", F.coalesce(is_json(F.col("item")), F.lit(False)))
        .withColumn("record", F.when(F.col("sound"), record)).drop("item"), "document_objects")

    unfit = ~F.col("is_end") & ~(F.col("sound") & F.col(f"record.{BROKEN}").isNull())
    found = objects.groupBy("document").agg(
        F.count_if(unfit).alias("unfit"), F.max("object_no").alias("last"),
        F.min(F.when(F.col("is_end"), F.col("object_no"))).alias("end"))
    reason = (F.when(F.col("end").isNull(), "array not closed")
              .when(F.col("end") < F.col("last"), "text after the array")
              .when(F.col("unfit") > 0, "unreadable object"))
    broken = materialize(found.select("document", reason.alias("reason")).where("reason is not null"),
                         "broken_documents")
    rows = objects.where(~F.col("is_end")).join(broken, "document", "left_anti").select("record.*")
    return rows.drop(BROKEN), broken
