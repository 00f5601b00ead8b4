"""Language identification: multinomial naive Bayes over hashed character n-grams.

A text's features are, for each letter, the letter, the pair with the next character and the
triple with both neighbours, in lower case and with everything but letters read as a gap. They
are hashed into a fixed number of bins. Training counts bins per language on a bounded sample of each;
the shares are mixed with those of all languages together, so that n-grams that a language has not
shown count the same for all and a language with little text does not win by them. The log-probability matrix (bins x languages) is sent to every task, which scores whole batches of
texts in numpy.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_documents, stored

#: What a text without letters is given.
UNDETERMINED = "und"
BINS = 1 << 16
#: Part of each language's shares that comes from all languages together.
SHARED = 0.2


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bins of all n-grams, shape (letters, 3), and the number of letters of each text."""
    parts = [(x or "").lower() for x in texts]
    points = np.frombuffer(("\0" + "\0".join(parts) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = _letters()[points]
    at = np.flatnonzero(is_letter)
    letters = np.where(is_letter, points, 0).astype(np.uint32)
    before, here, after = (letters[at + i] * np.uint32(m) for i, m in ((-1, 0x9E3779B1), (0, 0x85EBCA77), (1, 0xC2B2AE3D)))
    grams = np.stack([here, here ^ after, before ^ here ^ after], axis=1)
    grams = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    ends = np.cumsum([len(x) + 1 for x in parts])
    return grams, np.diff(np.searchsorted(at, ends), prepend=0)


def _slices(lengths: list[int], most: int = 1 << 19):
    """Runs of rows with about ``most`` characters together, which bounds the work arrays."""
    start, total = 0, 0
    for i, n in enumerate(lengths):
        total += n
        if total >= most:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(lengths):
        yield start, len(lengths)


class LanguageModel:
    """Log-probabilities of bins per language; its size is bounded by bins and languages."""

    def __init__(self, languages: list[str], log_prior: np.ndarray, log_probability: np.ndarray):
        self.languages, self.log_prior = languages, log_prior
        self.log_probability = log_probability

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        names, scores = [], []
        # A slice has a number for each letter and language.
        most = max(1 << 12, (1 << 22) // max(8, len(self.languages)))
        for start, end in _slices([len(x or "") for x in texts], most):
            grams, counts = text_features(texts[start:end])
            score = np.zeros((len(counts), len(self.languages)))
            full = np.flatnonzero(counts)
            if len(full) and self.languages:
                table = self.log_probability
                each = table[grams[:, 0]] + table[grams[:, 1]] + table[grams[:, 2]]
                first = np.concatenate([[0], np.cumsum(counts)[:-1]])[full]
                score[full] = np.add.reduceat(each, first, axis=0, dtype=np.float64) + self.log_prior
                best = score.argmax(axis=1)
                top = 1 / np.exp(score - score.max(axis=1, keepdims=True)).sum(axis=1)
                names += [self.languages[b] if n else UNDETERMINED for b, n in zip(best, counts, strict=True)]
                scores.append(np.where(counts > 0, top, 0.0))
            else:
                names += [UNDETERMINED] * len(counts)
                scores.append(np.zeros(len(counts)))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def train_language_model(labelled: DataFrame, sample_rows: int = 5000) -> LanguageModel:
    """Fit the classifier on about ``sample_rows`` whole texts of each language of ``labelled`` (text, lang).

    The sample is a fixed hash sample of the labelled rows with text; a language with fewer rows is
    learned from all of them. Without labelled rows the model knows no language and gives every text
    ``und``.
    """
    labelled = labelled.where("lang is not null and text is not null")
    common = labelled.groupBy("lang").count().toPandas()
    common = common.sort_values("lang", ignore_index=True)
    spark, languages = labelled.sparkSession, list(common["lang"])
    shares = [(name, math.ceil(min(1.0, sample_rows / n) * (1 << 20))) for name, n in zip(languages, common["count"].tolist(), strict=True)]
    taken = stored(spark.createDataFrame(shares, "lang string, taken long"), "languages")
    sample = labelled.select("text", "lang").join(taken, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("taken"))

    def count(batches):
        totals = {}
        for batch in batches:
            texts, names = batch["text"].to_pylist(), np.array(batch["lang"].to_pylist(), dtype=object)
            for start, end in _slices([len(x) for x in texts]):
                grams, counts = text_features(texts[start:end])
                owner = np.repeat(names[start:end], counts)
                for name in set(names[start:end]):
                    own = np.bincount(grams[owner == name].ravel(), minlength=BINS)
                    totals[name] = totals.get(name, 0) + own
        for name, total in totals.items():
            bins = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(bins), "bin": bins, "n": total[bins]})

    counted = (
        sample.select("text", "lang").mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    ).toPandas()
    place = {name: i for i, name in enumerate(languages)}
    table = np.zeros((BINS, len(languages)))
    table[counted["bin"].astype(int), counted["lang"].map(place).astype(int)] = counted["n"].astype(float)
    together = table.sum(axis=1, keepdims=True) + 0.1
    table = np.log((1 - SHARED) * table / np.maximum(table.sum(axis=0), 1) + SHARED * together / together.sum())
    size = common.set_index("lang")["count"].reindex(languages).to_numpy(dtype=float)
    return LanguageModel(languages, np.log(size / max(1.0, size.sum())), table.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score (posterior probability, 0 to 1).

    A text that is null or has no letters is ``und`` with score 0. Ties go to the language
    first in alphabetical order. Only the text is looked at; each row, repeated or not, gets a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            names, scores = shared.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose language can be told.

    Rejected are texts that are null or without letters, and those for which no language
    reaches ``min_score``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            names, scores = shared.value.predict(batch["text"].to_pylist())
            told = (np.array(names, dtype=object) != UNDETERMINED) & (scores >= min_score)
            yield batch.filter(pa.array(told, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept out of training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
