"""Exact deduplication by merging sorted digest runs in a tree.

Each input partition is one run of (digest, best document, count) entries. In every round,
``fan_in`` neighbouring runs are exchanged by digest, sorted and merged into one, and of equal
texts only the best document's identifier goes on. After log(runs) rounds each digest has
one entry. No round collects a run in one task: a run is spread over all tasks by digest, and
copies within a task are merged before the exchange, so that a text with very many copies
sends one entry per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import SPACES, read_documents, stored, text_or_empty


def _without_spaces() -> Column:
    return F.regexp_replace(text_or_empty(), f"{SPACES}+", "")


def digest_entries(docs: DataFrame) -> DataFrame:
    """One entry per row: doc_id, digest of the text without white space, its length, run number.

    ``n_kept`` and ``second`` (length and a second hash of the normalised text) verify that
    entries of equal digest are equal texts.
    """
    return (
        docs.select("doc_id", F.char_length(text_or_empty()).alias("n_chars"), _without_spaces().alias("normal"))
        .select(
            "doc_id",
            "n_chars",
            F.unhex(F.sha2("normal", 256)).alias("digest"),
            F.xxhash64("normal").alias("second"),
            F.char_length("normal").alias("n_kept"),
            F.spark_partition_id().alias("run"),
        )
    )


def merge_runs(entries: DataFrame, runs: int, fan_in: int = 8) -> DataFrame:
    """Merge digest runs round by round; returns (digest, second, n_kept, best, group_size).

    ``runs`` is the number of runs to begin with (run numbers beyond it wrap around).
    """
    merged = entries.select(
        "digest",
        "second",
        "n_kept",
        (F.col("run") % runs).alias("run"),
        F.struct(
            (-F.col("n_chars")).alias("shortness"),
            F.col("doc_id").isNull().alias("unnamed"),
            F.col("doc_id").alias("doc_id"),
        ).alias("best"),
        F.lit(1).cast("long").alias("group_size"),
    )
    while True:
        runs = -(-runs // fan_in)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("digest", "second", "n_kept", "run")
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
        if runs == 1:
            return merged.drop("run")


def find_copies(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """For every row, which document of its group of equal texts stays.

    Texts are equal when they are the same after removing all white space; a null text counts as
    empty, so null, empty and blank texts form one group. Of a group, the row whose original text
    has the most code points stays, then the one with the smallest doc_id; a null doc_id comes
    last. Rows repeated with the same doc_id and an equal text count as members but share the
    verdict. Other columns are ignored. An empty table gives no rows.

    Returns doc_id, keep_id, group_size, kept, text_sha256 (of the text without white space).
    """
    runs = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    entries = stored(digest_entries(docs), "digest_entries")
    keys = ["digest", "second", "n_kept"]
    groups = merge_runs(entries, runs, fan_in)
    return entries.join(groups, keys).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows that ``find_copies`` marks as kept, with all their columns."""
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha256")).distinct()
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.sha2(_without_spaces(), 256) == kept["kept_sha256"])
    return docs.join(kept, same, "left_semi")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies in the corpus, and the document that stands for each group."""
    return find_copies(read_documents(spark, data_dir))
