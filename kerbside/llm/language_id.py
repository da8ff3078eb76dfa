"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed byte trigrams of its
lower-cased letters. Each language has a few centroids, found by spherical
k-means over a bounded sample of its texts, so that registers and spellings
of one language need not share one average. A text takes the language of the
centroid with the highest cosine; one farther from it than nearly all texts
it was learnt from is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.blocks import map_in_small_batches
from kerbside.llm.clustering import spherical_k_means
from kerbside.llm.sampling import sample_per_class
from kerbside.sources.tables import read_table

DIMENSIONS = 4096
CENTROIDS = 4  # per language
SAMPLE_TEXTS = 3000  # texts that centroids are fitted on, over all languages
RADIUS_QUANTILE = 0.995
NO_LANGUAGE = "und"
HELD_OUT_FOLDS = 5
# ASCII other than letters becomes a space.
LETTER_BYTES = bytes(b if 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
LETTER = regex.compile(r"\p{L}")


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed trigrams; those of spaces only are left out."""
    words = b" ".join(text.lower().encode().translate(LETTER_BYTES).split())
    data = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    codes = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    slots = codes * np.uint32(0x9E3779B1) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
    return np.bincount(slots, minlength=DIMENSIONS)


def tf_idf(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """A row of length one for each text; a text without letters has zeros."""
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(rows, texts):
        row[:] = trigram_counts(text) * idf
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=rows, where=length > 0)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    radius: np.ndarray  # lowest cosine of a text that belongs to the centroid
    idf: np.ndarray

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float, bool]]:
        """Language, cosine to its centroid, and whether the text is too far from it."""
        for start in range(0, len(texts), 500):
            part = texts[start:start + 500]
            rows = tf_idf([text or "" for text in part], self.idf)
            near = rows @ self.centroids.T if len(self.languages) else np.zeros((len(part), 1))
            best = near.argmax(axis=1)
            for text, k, score in zip(part, best, near.max(axis=1)):
                if not self.languages or not text or not LETTER.search(text):
                    yield NO_LANGUAGE, 0.0, True
                else:
                    yield (self.languages[k], float(np.clip(score, 0, 1)),
                           bool(score < self.radius[k]))


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows of ``text`` each trigram slot occurs, and the number of rows."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(DIMENSIONS + 1, np.int64)  # the last slot counts the rows
        for part in parts:
            for text in part.column("text").to_pylist():
                found[:-1] += trigram_counts(text or "") > 0
            found[-1] += part.num_rows
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(found[slots])], ["slot", "n"])

    counts = np.zeros(DIMENSIONS + 1, np.int64)
    for slot, n in (texts.select("text").transform(map_in_small_batches, batches, "slot bigint, n bigint")
                    .groupBy("slot").agg(F.sum("n")).collect()):
        counts[slot] = n
    return counts[:-1], int(counts[-1])


def language_sample(docs: DataFrame) -> DataFrame:
    """About SAMPLE_TEXTS different texts, spread evenly over the languages.

    A text that many rows of a language repeat is there once, so copies do
    not make the sample larger.
    """
    languages = docs.select("lang").distinct().count()
    sample = sample_per_class(docs, "lang", "text", SAMPLE_TEXTS // max(languages, 1) + 1)
    return sample.select("lang", "text").distinct()


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows without either are left out.

    Trigram weights come from all rows, centroids from :func:`language_sample`.
    Without any row to learn from, the model knows no language.
    """
    docs = docs.where("text is not null and lang is not null")
    frequencies, total = document_frequencies(docs)
    idf = (np.log((1 + total) / (1 + frequencies)) + 1).astype(np.float32)
    by_language: dict[str, list[str]] = {}
    for lang, text in language_sample(docs).orderBy("lang", F.xxhash64("text")).collect():
        if LETTER.search(text):
            by_language.setdefault(lang, []).append(text)
    names, centroids, radius = [], [], []
    for lang, texts in sorted(by_language.items()):
        rows = tf_idf(texts, idf)
        centres = spherical_k_means(rows, CENTROIDS)
        near = rows @ centres.T
        own = near.argmax(axis=1)
        for k in np.unique(own):
            names.append(lang)
            centroids.append(centres[k])
            radius.append(np.quantile(near[own == k, k], 1 - RADIUS_QUANTILE))
    return LanguageModel(names, np.array(centroids, np.float32).reshape(-1, DIMENSIONS),
                         np.array(radius), idf)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each document's whole text, from the text alone.

    A null text and one without letters get ``und`` and score 0, and so does
    every text if the model knows no language. Of equally near languages the
    first in alphabetical order is taken. Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = list(shared.value.predict(part.column("text").to_pylist()))
            lang, score, rejected = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(lang, pa.string()),
                 pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").transform(
        map_in_small_batches, batches, "doc_id bigint, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all documents; a fifth of them, by doc_id, is never learnt from."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    found = predict_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
