"""How far the word use of each source departs from the others of its language.

Tasks fold whole documents into stripes: for each term the number of documents
that hold it and how often each source uses it. A task hands its stripes over
when they reach a bound, and they are merged by term. Each merged stripe then
gives its share of the divergence of every pair of sources at once, so no pair
of documents or of terms is ever formed.

The divergence of two sources is the sum over terms of (p - q)^2 / (p + q) of
their smoothed term shares p and q, in billionths and rounded down, all in
whole numbers: the result does not depend on how the work was split.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.blocks import map_in_small_batches
from kerbside.session import materialize
from kerbside.sources.tables import read_table

LEAST_DOCUMENTS = 10  # of a language that must hold a term
TOP_TERMS = 10
HELD_TERMS = 400_000  # terms of all sources that a task holds before it hands them over
PART_TERMS = 20_000  # terms whose stripes are compared in one call
CELLS = 1_000_000  # terms x sources compared at a time
# Letters in lower case; every other ASCII character separates terms. Other bytes stay.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
STRIPES = "lang string, source string, term string, documents bigint, uses bigint"
DIVERGENCES = "source string, part string, item string, value bigint"


def fold_stripes(docs: DataFrame) -> DataFrame:
    """Partial counts of each term by language and source, one row for each stripe entry.

    An entry without a term stands for each language and source that occurs.
    """

    def entries(held: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (documents, uses) in held.items():
            terms = list(documents)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(terms) + 1)), pa.array([source] * (len(terms) + 1)),
                 pa.array([b"", *terms]).cast(pa.string()), pa.array([0, *documents.values()]),
                 pa.array([0, *map(uses.__getitem__, terms)])],
                ["lang", "source", "term", "documents", "uses"])

    def fold(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = {}
        size = 0
        for part in parts:
            texts = part.column("text").cast(pa.binary())
            for lang, source, text in zip(part.column("lang").to_pylist(),
                                          part.column("source").to_pylist(), texts):
                documents, uses = held.setdefault((lang, source), (Counter(), Counter()))
                terms = text.as_py().translate(_TERM_BYTES).split()
                size -= len(documents)
                uses.update(terms)
                documents.update(set(terms))
                size += len(documents)
                if size > HELD_TERMS:
                    yield from entries(held)
                    held, size = {}, 0
        yield from entries(held)

    filled = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")]
    return docs.select(*filled).transform(map_in_small_batches, fold, STRIPES)


def merged_stripes(docs: DataFrame, least_documents: int) -> DataFrame:
    """(lang, term, sources, uses) of terms that enough documents of a language hold.

    The empty term lists all sources of each language.
    """
    return (fold_stripes(docs).groupBy("lang", "source", "term")
            .agg(F.sum("documents").alias("documents"), F.sum("uses").alias("uses"))
            .groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"),
                 F.sort_array(F.collect_list(F.struct("source", "uses"))).alias("stripe"))
            .where((F.col("documents") >= least_documents) | (F.col("term") == ""))
            .select("lang", "term", "stripe.source", "stripe.uses"))


def share(uses: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (uses + 2) / (total + 2 * terms)), exact for totals below 9 * 10^15."""
    over = np.asarray(total + 2 * terms)
    found, rest = np.zeros(np.broadcast(uses, over).shape, np.int64), uses + 2
    for _ in range(3):  # three digits at a time, so that nothing exceeds 64 bits
        rest = rest * 1_000
        found = found * 1_000 + rest // over
        rest = rest % over
    return found + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_sources(stripes: pa.Table, groups: pa.Table) -> pa.Table:
    """What some stripes of a language add to each pair of sources, and their most telling terms.

    ``groups`` lists the language's sources with their ``total`` uses and the
    language's number of ``terms``.
    """
    names = np.array(groups.column("source").to_pylist(), object)
    order = np.argsort(names)
    names, total = names[order], groups.column("total").to_numpy()[order]
    terms, width = int(groups.column("terms")[0].as_py()), len(names)
    place = dict(zip(names.tolist(), range(width)))
    words = np.array(stripes.column("term").to_pylist(), object)
    sums = np.zeros((width, width), np.int64)
    best: list[list[tuple[int, str]]] = [[] for _ in names]
    step = max(CELLS // width, 1)
    for start in range(0, len(words), step):
        block = stripes.slice(start, step)
        uses = np.zeros((block.num_rows, width), np.int64)
        lists = block.column("uses").combine_chunks()
        uses[np.repeat(np.arange(block.num_rows), lists.value_lengths().to_numpy()),
             [place[name] for name in block.column("source").combine_chunks().flatten().to_pylist()]
             ] = lists.flatten().to_numpy()
        p = share(uses, total, terms)
        overall = share(uses.sum(axis=1), total.sum(), terms)
        for k in range(width):
            sums[k] += divergence(p, p[:, k:k + 1]).sum(axis=0)
            rows = np.flatnonzero((uses[:, k] > 0) & (p[:, k] > overall))
            found = zip((-divergence(p[rows, k], overall[rows])).tolist(), words[start + rows])
            # Code points sort like UTF-8.
            best[k] = sorted([*best[k], *found])[:TOP_TERMS]
    out = [(names[a], "pair", names[b], int(sums[a, b]))
           for a in range(width) for b in range(width) if a != b]
    out += [(names[k], "term", word, -value) for k in range(width) for value, word in best[k]]
    return pa.table(list(map(list, zip(*out))) or [[]] * 4, schema=pa.schema(
        [("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())]))


def source_divergences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per source, its divergence from each other source of the language and its most telling terms.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls in them count as
    empty, and other columns are not read. A term is a run of letters and
    characters beyond ASCII, with A to Z in lower case. Only terms in at least
    ``least_documents`` documents of the language count. Rows with ``part``
    ``pair`` rank all other sources, the most distant first; those with
    ``term`` rank up to ten terms that the source uses more than its language
    does. Ties go by item. Repeated rows count each time, as do repeated texts.
    A source without terms has the same share for each. An empty table gives
    no rows.
    """
    stripes = materialize(merged_stripes(docs, least_documents), "term_stripes")
    kept = stripes.where("term != ''")
    entries = kept.select("lang", F.explode(F.arrays_zip("source", "uses")).alias("entry"))
    totals = entries.groupBy("lang", F.col("entry.source").alias("source")).agg(
        F.sum("entry.uses").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = materialize(
        stripes.where("term = ''").select("lang", F.explode("source").alias("source"))
        .join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .na.fill(0, ["total", "terms"]), "source_totals")
    # Every part of a language's stripes meets the totals of all its sources.
    parts = kept.count() // PART_TERMS + 1
    by_part = kept.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(parts)))
    spread = groups.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")))

    def compare(key: tuple, some: pa.Table, sources: pa.Table) -> pa.Table:
        found = compare_sources(some, sources)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * found.num_rows, pa.string()))

    found = (by_part.groupBy("lang", "bucket").cogroup(spread.groupBy("lang", "bucket"))
             .applyInArrow(compare, f"lang string, {DIVERGENCES}"))
    ranks = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(ranks))
            .where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)))


def document_source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """Divergences of all sources of ``documents``."""
    return source_divergences(read_table(spark, root, "documents"))
