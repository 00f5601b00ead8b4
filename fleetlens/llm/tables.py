"""Readers of the corpus tables and the column handling that the operators share."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import fleetlens
from fleetlens.session import work_dir

#: White space as the operators see it: blank, tab, line feed, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]"


def _share_package(spark: SparkSession) -> None:
    """Let Python workers find this package where the driver did, if nobody told them where."""
    root = str(Path(fleetlens.__file__).resolve().parents[1])
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    _share_package(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors: vec_id, embedding, label."""
    _share_package(spark)
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def text_or_empty(name: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    This cuts the lineage at a copy that survives lost executors, and lets the planner see
    the table's real size before it chooses how to join it.
    """
    path = f"{work_dir(df.sparkSession, name)}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
