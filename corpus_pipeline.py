"""Prepare a corpus for training: tell languages, drop repeats, mix sources, encode.

Each stage takes the documents that the one before it kept and returns a DataFrame, which is
written as Parquet and read again for the next. All but the last keep the columns of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import language_id, line_dedup, similarity_join, source_mixing, subword_sampling
from fleetlens.llm.tables import read_documents, stored


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told.

    Those are null texts, texts without letters, and texts for which no language has a probability of a half.
    The languages are learned from the labels of the corpus, so one with texts but no label is an error.
    """
    model = language_id.train_language_model(docs)
    if not model.languages and not docs.where("text is not null").isEmpty():
        raise ValueError("no document has a language label to learn from")
    return language_id.keep_identified(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents of which nothing is left."""
    return line_dedup.drop_repeated_lines(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity_join.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents from each source until its share of the token budget is met."""
    return source_mixing.choose_documents(
        docs, source_mixing.document_tree(), source_mixing.DOCUMENT_WEIGHTS, share=0.8, max_epochs=1
    )


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text, one sampled segmentation each."""
    return subword_sampling.sample_encodings(docs, subword_sampling.read_vocabulary(), k=1)


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_similar_documents", drop_similar_documents),
    ("mix_sources", mix_sources),
    ("encode_documents", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the corpus; returns the encoded documents."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
