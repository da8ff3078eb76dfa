"""Text quality as an ordinal grade.

A cumulative-link model gives each text one score, the sum of weights of its
hashed features, and cuts the scale of scores at ordered thresholds: the
probability that the grade exceeds k is logistic(score - threshold k). All
grades share the weights, so a grade with few ratings profits from the others.
Features are a text's different words and the shapes they are written in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.blocks import map_in_small_batches
from kerbside.llm.sampling import sample_per_class
from kerbside.sources.tables import read_table

SAMPLE_PER_GRADE = 2_500  # rated texts that the model is fitted on, for each grade
LEAST_TEXTS = 2  # of the sample, that must hold a feature before it gets a weight
ROUNDS = 150
PENALTY = 2e-4
KEPT_WORDS = 200_000  # distinct words a worker remembers before it starts anew
LEAST_PROBABILITY = 0.3  # of the wanted grade; below the even chance, as a lost good text costs more
TOXIC, POOR, GOOD = 0, 1, 2

_SHAPES = [(regex.compile(pattern), shape) for pattern, shape in (
    (r"\p{Lu}+", "A"), (r"[\p{L}--\p{Lu}]+", "a"), (r"\p{N}+", "0"), (r"([^\p{L}\p{N}])\1+", r"\1"))]
_EDGES = regex.compile(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$")


def word_feature(word: str) -> int:
    """Hash of a word in lower case without the signs around it."""
    return crc32(_EDGES.sub("", word).lower().encode())


def shape_feature(word: str) -> int:
    """Hash of how a word is written: runs of capitals, letters, digits and signs."""
    for pattern, shape in _SHAPES[3:] + _SHAPES[:3]:
        word = pattern.sub(shape, word)
    return crc32(b"\0shape" + word.encode())


def repeat_feature(words: list[str]) -> int:
    """Hash of the share, in tenths, of words that repeat the word before them."""
    return crc32(b"\0repeat%d" % (10 * sum(map(eq, words, words[1:])) // len(words)))


def text_features(text: str) -> dict[int, float]:
    """Feature values: 1 for each different word, and the share of each shape among them."""
    words = text.split()
    found: dict[int, float] = {}
    if words:
        different = set(words)
        found[repeat_feature(words)] = 1.0
        for word in different:
            key, shape = word_feature(word), shape_feature(word)
            found[key] = found.get(key, 0.0) + 1.0
            found[shape] = found.get(shape, 0.0) + SHAPE_SCALE / len(different)
    return found


SHAPE_SCALE = 10.0  # lets the shares of shapes learn as fast as single words


@dataclass(frozen=True)
class GradeModel:
    weights: dict[int, float]
    thresholds: np.ndarray  # ascending, one fewer than there are grades

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability that the grade exceeds 0, 1, ... for each score."""
        return _logistic(scores[:, None] - self.thresholds[None])


class TextScorer:
    """Scores whole texts, looking up each different word's weights once per worker."""

    def __init__(self, model: GradeModel):
        self.weights = model.weights
        self.by_word: dict[str, float] = {}
        self.by_shape: dict[str, float] = {}

    def score(self, text: str | None) -> float | None:
        """The text's score; None for a text without words."""
        words = (text or "").split()
        if not words:
            return None
        different = set(words)
        if len(self.by_word) > KEPT_WORDS:
            self.by_word, self.by_shape = {}, {}
        weight = self.weights.get
        for word in different.difference(self.by_word):
            self.by_word[word] = weight(word_feature(word), 0.0)
            self.by_shape[word] = weight(shape_feature(word), 0.0)
        return (weight(repeat_feature(words), 0.0)
                + sum(map(self.by_word.__getitem__, different))
                + sum(map(self.by_shape.__getitem__, different)) * SHAPE_SCALE / len(different))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_grades(rated: DataFrame) -> GradeModel:
    """Fit to ``text`` and ``grade`` (0, 1, ...), with at most about SAMPLE_PER_GRADE rows a grade.

    The caller bounds the rows, for instance by :func:`sample_per_class`.
    Each grade weighs the same, however many rows it has. Features loosely tied
    to the grades count less, but none is left out for it: with few rows, or
    for rare words, loose ties are all there is. Without any row, each text
    gets grade 0.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [text_features(text or "") for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("grade"), pa.array([list(own) for own in found], pa.list_(pa.int64())),
                 pa.array([list(own.values()) for own in found], pa.list_(pa.float64()))],
                ["grade", "features", "amounts"])

    rows = (rated.selectExpr("cast(grade as int) grade", "text")
            .transform(map_in_small_batches, batches, "grade int, features array<bigint>, amounts array<double>").toArrow())
    grades = rows.column("grade").to_numpy()
    if not len(grades):
        return GradeModel({}, np.array([np.inf]))
    lengths = rows.column("features").combine_chunks().value_lengths().to_numpy()
    features = rows.column("features").combine_chunks().flatten().to_numpy()
    amounts = rows.column("amounts").combine_chunks().flatten().to_numpy()
    names, column, texts = np.unique(features, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(grades)), lengths)
    trust = _trust(_association(row, column, grades, texts), int((texts >= LEAST_TEXTS).sum()))
    kept = (texts >= LEAST_TEXTS)[column]
    row, amounts = row[kept], (amounts * trust[column])[kept]
    used, column = np.unique(column[kept], return_inverse=True)
    weights, thresholds = _fit(row, column, amounts, grades, len(used))
    return GradeModel(dict(zip(names[used].tolist(), (weights * trust[used]).tolist())), thresholds)


def _trust(association: np.ndarray, features: int) -> np.ndarray:
    """Factors from 0 to 1 that shrink features whose tie to the grades may be chance.

    Among n features without any tie the largest chi-squared (of two degrees
    of freedom) is about 2 log n; twice that counts in full.
    """
    return np.minimum(association / (4 * np.log(features + 2)), 1) ** 2


def _association(row: np.ndarray, column: np.ndarray, grades: np.ndarray,
                 texts: np.ndarray) -> np.ndarray:
    """Chi-squared statistic of each feature's presence against the grades."""
    found = np.zeros(len(texts))
    for grade, total in enumerate(np.bincount(grades)):
        seen = np.bincount(column[grades[row] == grade], minlength=len(texts))
        usual = np.maximum(texts * total / len(grades), 1e-9)
        found += (seen - usual) ** 2 / usual
    return found


def _fit(row: np.ndarray, column: np.ndarray, amount: np.ndarray, grades: np.ndarray,
         width: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood with a quadratic penalty, by Adam over all rows at once."""
    levels = max(int(grades.max()), 1)
    share = 1 / np.maximum(np.bincount(grades, minlength=levels + 1), 1)[grades]
    share /= share.sum()
    # Thresholds stay ordered as a first one and the logarithms of the steps after it.
    values = np.zeros(width + levels)
    values[width] = -1.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, ROUNDS + 1):
        weights = values[:width]
        steps = np.concatenate([values[width:width + 1], np.exp(values[width + 1:])])
        bounds = np.concatenate([[-np.inf], np.cumsum(steps), [np.inf]])
        scores = np.bincount(row, amount * weights[column], len(grades))
        upper, lower = (_logistic(bounds[grades + k] - scores) for k in (1, 0))
        within = np.maximum(upper - lower, 1e-12)
        slope = share * (1 - upper - lower)
        slopes = np.bincount(column, amount * slope[row], width) + PENALTY * weights
        by_bound = np.zeros(levels + 2)
        np.add.at(by_bound, grades + 1, -share * upper * (1 - upper) / within)
        np.add.at(by_bound, grades, share * lower * (1 - lower) / within)
        after = np.cumsum(by_bound[1:-1][::-1])[::-1]  # a step moves all later thresholds
        after[1:] *= steps[1:]
        gradient = np.concatenate([slopes, after])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        values -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    steps = np.concatenate([values[width:width + 1], np.exp(values[width + 1:])])
    return values[:width], np.cumsum(steps)


def grade_documents(docs: DataFrame, model: GradeModel, wanted: int = GOOD,
                    least: float = LEAST_PROBABILITY) -> DataFrame:
    """Expected grade of each document's whole text, and whether it is selected.

    A document is kept if its grade is ``wanted`` or better with a probability
    of ``least`` at least. A text that is null or without words has grade 0
    and is not kept; nor is any text if the model saw none of that grade.
    Repeated rows give repeated results, an empty table an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(shared.value)
        for part in parts:
            expected, tail = _grades(scorer, shared.value, part, wanted)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(expected), pa.array(tail), pa.array(tail >= least)],
                ["doc_id", "expected_grade", "tail_probability", "kept"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").transform(
        map_in_small_batches, batches, "doc_id bigint, expected_grade double, tail_probability double, kept boolean")


def _grades(scorer: TextScorer, model: GradeModel, part: pa.RecordBatch,
            wanted: int) -> tuple[np.ndarray, np.ndarray]:
    scores = [scorer.score(text) for text in part.column("text").to_pylist()]
    above = model.above(np.array([score or 0.0 for score in scores]))
    above[[score is None for score in scores]] = 0.0
    known = wanted <= above.shape[1]
    return above.sum(axis=1), above[:, wanted - 1] if known else np.zeros(len(scores))


def select_documents(docs: DataFrame, model: GradeModel, wanted: int = GOOD,
                     least: float = LEAST_PROBABILITY) -> DataFrame:
    """The documents that :func:`grade_documents` keeps, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(shared.value)
        for part in parts:
            yield part.filter(pa.array(_grades(scorer, shared.value, part, wanted)[1] >= least))

    return docs.transform(map_in_small_batches, batches, docs.schema)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> GradeModel:
    """Fit on labelled documents: toxic ones have grade 0, other poor ones 1, good ones 2.

    Of each grade about SAMPLE_PER_GRADE labels are used at most.
    """
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(
        F.col("quality") == 1, GOOD)
    graded = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), grade.alias("grade"))
    sample = sample_per_class(graded.where("grade is not null"), "grade", "doc_id", SAMPLE_PER_GRADE)
    texts = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    # The sample's size is bounded, so it goes to the texts; they are not shuffled.
    return fit_grades(texts.join(F.broadcast(sample), "doc_id").select("grade", "text").distinct())


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of all documents, learnt from the labelled ones."""
    docs = read_table(spark, root, "documents")
    return grade_documents(docs, fit_on_labels(docs, read_table(spark, root, "labels")))
