"""Near-duplicate vectors: k-means cells, blocked cosine products, one representative per group.

Spherical k-means cuts the space into cells. A vector lives in the cell of
its nearest centroid and also visits those cells whose border is so close
that a vector within the similarity bound may live behind it, so no link
between cells is lost. Within a cell, blocks of rows are multiplied with each
other; a large cell is spread over many such products.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.blocks import map_in_small_batches
from kerbside.llm.clustering import spherical_k_means
from kerbside.llm.components import connected_components
from kerbside.session import materialize
from kerbside.sources.tables import read_table

SAMPLE_ROWS = 20_000  # vectors that the centroids are fitted on
ROWS_PER_SQUARED_CELLS = 200  # cells grow with the square root of the rows, as each border costs copies
MOST_CELLS = 512  # keeps the centroids, which every task holds, under a few MB
BLOCK_ROWS = 2_048
PLACED = ("key bigint, weight bigint, label string, vector binary, "
          "home int, cell int, visits array<int>")


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of unit length in double precision; shorter vectors end in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors.to_pylist()):
        row[:len(vector)] = vector
    # Scaling by the largest component first keeps the squares of any finite vector finite.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable() -> Column:
    """Whether a row has a label and a vector with a direction, never null."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(F.col("label").isNotNull() & finite
                      & F.exists("embedding", lambda x: x != 0), F.lit(False))


def _place(distinct: DataFrame, centroids: np.ndarray, similarity: float) -> DataFrame:
    """One row per vector and cell that it lives in or visits.

    Take linked vectors u and v that live in cells a and b. They lie at most
    ``gap`` apart, and on different sides of the plane halfway between the
    centroids, so one of them is within half the gap of that plane. That one
    visits the other's cell.
    """
    half_gap = np.sqrt(2 - 2 * similarity) / 2 + 1e-9
    apart = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)
    shared = distinct.sparkSession.sparkContext.broadcast((centroids, apart))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, between = shared.value
        for part in parts:
            rows = _matrix(part.column("embedding"), centres.shape[1])
            near = rows @ centres.T
            home = near.argmax(axis=1)
            behind = near[np.arange(len(rows)), home][:, None] - near
            stays = behind <= half_gap * between[home]
            row, cell = np.nonzero(stays)
            visits = [np.flatnonzero(own).astype(np.int32) for own in stays]
            packed = pa.array([vector.tobytes() for vector in rows], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(row)), part.column("weight").take(pa.array(row)),
                 part.column("label").take(pa.array(row)), packed.take(pa.array(row)),
                 pa.array(home[row].astype(np.int32)), pa.array(cell.astype(np.int32)),
                 pa.array(visits, pa.list_(pa.int32())).take(pa.array(row))],
                ["key", "weight", "label", "vector", "home", "cell", "visits"])

    return distinct.transform(map_in_small_batches, batches, PLACED)


def _block_links(similarity: float):
    """Links among the rows of one block, or between those of two."""

    def links(block: pd.DataFrame) -> pd.DataFrame:
        left = block[block["part"] == block["low"]]
        right = block[block["part"] == block["high"]]
        rows = np.stack([np.frombuffer(v) for v in left["vector"]]) if len(left) else None
        others = np.stack([np.frombuffer(v) for v in right["vector"]]) if len(right) else None
        if rows is None or others is None:
            return pd.DataFrame({"key": [], "links": [], "other": []})
        linked = rows @ others.T >= similarity
        linked &= _counted_here(left, right)
        same = block["low"].iat[0] == block["high"].iat[0]
        if same:
            np.fill_diagonal(linked, False)
        links = [(left["key"], linked @ right["weight"].to_numpy())]
        if not same:
            links.append((right["key"], linked.T @ left["weight"].to_numpy()))
        found = pd.DataFrame({"key": np.concatenate([ids for ids, _ in links]),
                              "links": np.concatenate([counts for _, counts in links])})
        found = found[found["links"] > 0]
        found["other"] = found["key"].map(
            _roots(linked, left["key"].to_numpy(), right["key"].to_numpy()))
        return found

    return links


def _counted_here(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Whether this cell is the one that counts a pair, should it be linked.

    Two vectors may meet in both their cells; the one with the lower number
    counts them. Two visitors are counted where they live.
    """
    cell = int(left["cell"].iat[0])

    def visits(rows: pd.DataFrame, homes: np.ndarray) -> np.ndarray:
        own = [set(cells) for cells in rows["visits"]]
        columns, place = np.unique(homes, return_inverse=True)
        found = np.array([[home in cells for home in columns.tolist()] for cells in own], bool)
        return found[:, place]

    one, two = left["home"].to_numpy(), right["home"].to_numpy()
    first = (one == cell)[:, None] & ((two >= cell)[None] | ~visits(left, two))
    second = (two == cell)[None] & ((one >= cell)[:, None] | ~visits(right, one).T)
    return np.where((one == cell)[:, None], first, second)


def _roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> dict[int, int]:
    """The smallest id of each group of linked rows, by breadth-first search."""
    found: dict[int, int] = {}
    open_left = linked.any(axis=1)
    for start in np.flatnonzero(open_left):
        if not open_left[start]:
            continue
        rows, columns = np.array([start]), np.zeros(0, np.int64)
        seen_left = np.zeros(len(left), bool)
        seen_right = np.zeros(len(right), bool)
        seen_left[start] = True
        while len(rows):
            columns = np.flatnonzero(linked[rows].any(axis=0) & ~seen_right)
            seen_right[columns] = True
            rows = np.flatnonzero(linked[:, columns].any(axis=1) & ~seen_left)
            seen_left[rows] = True
        open_left &= ~seen_left
        ids = np.concatenate([left[seen_left], right[seen_right]])
        found.update(dict.fromkeys(ids.tolist(), int(ids.min())))
    return found


def link_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Groups of vectors of one label linked by a cosine of at least ``similarity``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    not read. Returns for each row its number of links, the smallest vec_id
    that links lead to, and whether it is the one kept. Rows without a label
    and vectors that are null, zero or hold null or non-finite components
    link with nothing; of vectors of unlike length, the shorter ends in
    zeros. Equal vectors are compared with others once and counted each.
    Rows that share a vec_id stay rows of their own, each with its own links.
    """
    vectors = vectors.selectExpr("cast(vec_id as bigint) vec_id", "embedding",
                                 "cast(label as string) label")
    usable = vectors.where(_usable())
    distinct = materialize(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("weight")).withColumn(
        "key", F.monotonically_increasing_id()), "distinct_vectors")
    total, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not total:
        return vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                              F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    share = F.lit(min(1 << 40, (1 << 40) * SAMPLE_ROWS // total))
    sample = distinct.where(F.pmod(F.xxhash64("key"), F.lit(1 << 40)) < share)
    rows = sample.select("embedding").toArrow().column("embedding").combine_chunks()
    cells = min(MOST_CELLS, isqrt(total // ROWS_PER_SQUARED_CELLS) + 1)
    centroids = spherical_k_means(_matrix(rows, width), cells) if len(rows) else np.eye(1, width)

    placed = materialize(_place(distinct, centroids, similarity), "placed_vectors")
    sizes = placed.groupBy("label", "cell").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = (placed.join(sizes, ["label", "cell"]).withColumn("part", part)
              .withColumn("with", other)
              .withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with"))
              .drop("parts", "with"))
    links = materialize(blocks.groupBy("label", "cell", "low", "high").applyInPandas(
        _block_links(similarity), "key bigint, links bigint, other bigint"), "vector_links")

    groups = connected_components(links.select("key", "other"))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    classes = (distinct.join(counts, "key", "left").join(groups.withColumnRenamed("id", "key"), "key", "left")
               .withColumn("component", F.coalesce("component", "key")))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = usable.join(classes.join(smallest, "component"), ["label", "embedding"]).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    alone = vectors.where(~_usable()).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(read_table(spark, root, "embeddings"))
