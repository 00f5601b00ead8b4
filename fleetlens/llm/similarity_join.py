"""N-gram Jaccard join with Bayesian pruning of candidate pairs.

Texts are compared by their sets of word n-grams. MinHash bands put texts that may be similar
into one block. Within a block, pairs are compared by their MinHash values a few at a time, and a
pair is dropped as soon as the posterior probability that its similarity reaches the threshold
falls below a tolerance. The pairs that remain are verified exactly on the n-gram sets.

Pairs never leave a task: it returns each text's number of links and one path of links through each
group it sees, so the output grows with the texts and not with the square of a group.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.fingerprints import Sequence, mix, text_slices, word_hashes
from fleetlens.llm.tables import read_documents, stored

HASHES = 128
BAND = 4
STEP = 16
_MULTIPLIERS = np.random.default_rng(5).integers(0, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngrams(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of several texts, and where each text's begin.

    A text of fewer than ``n`` words, but at least one, has one n-gram: all its words.
    """
    count = np.diff(first)
    own = np.where(count > 0, np.maximum(1, count - n + 1), 0)
    begin = np.concatenate([[0], np.cumsum(own)])
    start = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], own)
    end = np.minimum(start + n, np.repeat(first[1:], own))
    return mix(Sequence(words).stretch(start, end)), begin


def signatures(grams: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """MinHash values, 16 bits each, of every text; texts without n-grams have zeros."""
    values = np.zeros((len(begin) - 1, HASHES), np.uint16)
    full = np.flatnonzero(np.diff(begin))
    if len(full):
        for i, factor in enumerate(_MULTIPLIERS):
            ranks = ((grams * factor) >> np.uint64(32)).astype(np.uint32)
            values[full, i] = np.minimum.reduceat(ranks, begin[full]).astype(np.uint16)
    return values


@cache
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """After each STEP values, the fewest matches with which a pair stays in the running.

    With a uniform prior, similarity given m matches of n is Beta(m + 1, n - m + 1); its chance to
    reach the threshold is the chance of at most m successes in n + 1 trials at the threshold.
    """
    least = []
    for n in range(STEP, HASHES + 1, STEP):
        chance, total, m = (1 - threshold) ** (n + 1), 0.0, 0
        while True:
            total += chance
            if total >= tolerance:
                break
            chance *= (n + 1 - m) / (m + 1) * threshold / (1 - threshold)
            m += 1
        least.append(m)
    return tuple(least)


def _summaries(n: int):
    def summarise(batches):
        for batch in batches:
            for start, end, data, offsets in text_slices(batch["text"]):
                words, _, _, first = word_hashes(data, offsets)
                grams, begin = ngrams(words, first, n)
                values = signatures(grams, begin)
                whole = Sequence(words).stretch(first[:-1], first[1:])
                check = Sequence(mix(words)).stretch(first[:-1], first[1:])
                size = len(values)
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * HASHES), size, [None, pa.py_buffer(values)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, size), batch["version"].slice(start, size), pa.array(whole.view(np.int64)), pa.array(check.view(np.int64)),
                     pa.array(np.diff(begin)), packed.cast(pa.binary())],
                    ["doc_id", "version", "words", "check", "n_grams", "signature"],
                )

    return summarise


def _bands(batches):
    """One row per band of a text; equal keys mean equal values in the same band."""
    for batch in batches:
        if len(batch):
            values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint64).reshape(len(batch), -1)
            keys = mix(values + mix(np.arange(values.shape[1], dtype=np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch["text_id"].to_numpy(), values.shape[1])), pa.array(keys.ravel().view(np.int64))],
                ["text_id", "key"],
            )


def _gram_sets(n: int):
    """Sorted distinct n-grams of each text, packed in 8 bytes each."""

    def collect(batches):
        for batch in batches:
            for start, end, data, offsets in text_slices(batch["text"]):
                words, _, _, first = word_hashes(data, offsets)
                grams, begin = ngrams(words, first, n)
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]
                rest = batch.drop_columns(["text"]).slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sets, pa.binary())], [*rest.schema.names, "grams"])

    return collect


def _compare_blocks(threshold: float, tolerance: float):
    """Links between the texts of two parts of a block, or within one part."""
    least = least_matches(threshold, tolerance)

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table["text_id"].to_numpy(), table["copies"].to_numpy()
        part, other = table["part"].to_numpy(), table["other"].to_numpy()
        left = np.flatnonzero(table["side"].to_numpy() == 0)
        right = left if part[0] == other[0] else np.flatnonzero(table["side"].to_numpy() == 1)
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(ids), -1)
        sets = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        numbered = np.unique(np.concatenate(sets), return_inverse=True)[1]
        sets = np.split(numbered, np.cumsum(sizes)[:-1])
        present = np.zeros(numbered.max(initial=0) + 1, bool)
        links = np.zeros(len(ids), np.int64)
        group = np.arange(len(ids))

        def top(x: int) -> int:
            while group[x] != x:
                group[x] = group[group[x]]
                x = group[x]
            return x

        for i in left:
            near = right[right > i] if right is left else right
            near = near[np.minimum(sizes[near], sizes[i]) >= threshold * np.maximum(sizes[near], sizes[i])]
            matches = np.zeros(len(near), np.int64)
            for step, needed in enumerate(least):
                if not len(near):
                    break
                span = slice(step * STEP, (step + 1) * STEP)
                matches += (values[near, span] == values[i, span]).sum(axis=1)
                near, matches = near[matches >= needed], matches[matches >= needed]
            if not len(near):
                continue
            present[sets[i]] = True
            joined = np.concatenate([sets[j] for j in near])
            common = np.add.reduceat(present[joined], np.concatenate([[0], np.cumsum(sizes[near])[:-1]]), dtype=np.int64)
            present[sets[i]] = False
            near = near[common >= threshold * (sizes[near] + sizes[i] - common) - 1e-9]
            links[near] += copies[i]
            links[i] += copies[near].sum()
            for j in near:
                a, b = sorted((top(i), top(j)))
                group[b] = a
        tops = np.array([top(x) for x in range(len(ids))], dtype=int)
        linked = links > 0
        return pa.table({"text_id": ids[linked], "links": links[linked], "to": ids[tops][linked]})

    return compare


#: What tells rows apart: a doc_id may be repeated with another text.
KEY = ["doc_id", "version"]


def _keyed(docs: DataFrame, *columns: Column) -> DataFrame:
    """doc_id, version (a hash of the text) and the given columns."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), *columns)


def find_similar(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    tolerance: float = 1e-6,
    part_texts: int = 600,
    part_grams: int = 300_000,
) -> DataFrame:
    """Groups of documents whose word n-gram sets have a Jaccard similarity of ``threshold`` or more.

    Documents with the same words in the same order are one text. A text's links are the other
    texts similar to it; groups are the connected components of the links. A large block is compared
    in parts of about ``part_texts`` texts or ``part_grams`` n-grams, two parts per task.

    Null, empty and blank texts are similar to nothing and form a group each; a null doc_id takes no
    part. Repeated rows count as copies; different texts with one doc_id are judged each by itself.
    Returns, for every row with a doc_id, doc_id, class_id (the group's smallest doc_id) and n_links,
    the number of other rows similar to it.
    """
    return _grouped_rows(docs, threshold, n, tolerance, part_texts, part_grams).select("doc_id", "class_id", "n_links")


def _grouped_rows(
    docs: DataFrame, threshold: float, n: int, tolerance: float = 1e-6, part_texts: int = 600, part_grams: int = 300_000
) -> DataFrame:
    """``find_similar`` with the columns version and component, the group's number (null without words)."""
    named = _keyed(docs, F.col("text")).where("doc_id is not null")
    summaries = stored(
        named.mapInArrow(_summaries(n), "doc_id long, version long, words long, check long, n_grams long, signature binary"),
        "summaries",
    )
    full = summaries.where("n_grams > 0")
    same = ["words", "check", "n_grams"]
    texts = full.groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    texts = stored(texts.withColumn("text_id", F.monotonically_increasing_id()), "texts")
    # One row stands for each text.
    signed = full.join(texts, [*same, "doc_id"]).dropDuplicates([*same, "doc_id"])
    signed = stored(signed.select("text_id", *KEY, "copies", "n_grams", "signature"), "signed")
    bands = signed.select("text_id", "signature").mapInArrow(_bands, "text_id long, key long")
    shared = stored(bands.groupBy("key").agg(F.min("text_id").alias("first"), F.max("text_id").alias("last")).where("first < last"), "bands")
    blocks = connected_components(bands.join(shared, "key").select(F.col("text_id").alias("a"), F.col("first").alias("b")))
    members = stored(
        signed.join(blocks.withColumnRenamed("node", "text_id"), "text_id").withColumnRenamed("component", "block"), "members"
    )
    parts = members.groupBy("block").agg(
        F.ceil(F.greatest(F.count("*") / part_texts, F.sum("n_grams") / part_grams)).cast("int").alias("parts")
    )
    placed = members.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("text_id"), F.col("parts")).cast("int"))
    with_sets = named.join(placed.drop("n_grams"), KEY).dropDuplicates(KEY)
    schema = "text_id long, signature binary, copies long, block long, parts int, part int, grams binary"
    with_sets = with_sets.select("text_id", "signature", "copies", "block", "parts", "part", "text").mapInArrow(_gram_sets(n), schema)
    pairs = (
        with_sets.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("side", (F.col("part") > F.col("with")).cast("int"))
        .withColumn("other", F.greatest("part", "with"))
        .withColumn("part", F.least("part", "with"))
        .drop("with", "parts")
    )
    found = stored(
        pairs.groupBy("block", "part", "other").applyInArrow(_compare_blocks(threshold, tolerance), "text_id long, links long, to long"),
        "found",
    )
    groups = connected_components(found.select(F.col("text_id").alias("a"), F.col("to").alias("b")))
    groups = stored(texts.select("text_id", "doc_id").join(groups.withColumnRenamed("node", "text_id"), "text_id"), "groups")
    classes = groups.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    classes = stored(groups.drop("doc_id").join(classes, "component"), "classes")
    verdicts = (
        texts.join(classes, "text_id", "left")
        .join(found.groupBy("text_id").agg(F.sum("links").alias("links")), "text_id", "left")
        .select(
            *same,
            F.coalesce("component", "text_id").alias("component"),
            F.coalesce("class_id", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    verdicts = stored(verdicts, "verdicts")
    return summaries.drop("signature").join(verdicts, same, "left").select(
        *KEY, "component", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each_group(docs: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """One document of each group of similar ones, with all its columns.

    Of every group the document with the smallest doc_id stays. If that doc_id is repeated within the
    group, one of its rows stays. Texts without words are similar to nothing, but of rows that repeat
    both doc_id and text only one stays. Rows without a doc_id all stay.
    """
    rows = _grouped_rows(docs, threshold, n).groupBy(*KEY, "component", "class_id").agg(F.count("*").alias("rows"))
    namesakes = Window.partitionBy("doc_id", "component", F.when(F.col("component").isNull(), F.col("version"))).orderBy("version")
    goes = (F.col("doc_id") != F.col("class_id")) | (F.row_number().over(namesakes) > 1)
    # Most rows stay and are not repeated; only the others are listed.
    listed = stored(rows.select(*KEY, "rows", goes.alias("goes")).where("goes or rows > 1").drop("rows"), "listed")
    keyed = _keyed(docs, F.struct("*").alias("doc"))
    once = keyed.join(listed.where("not goes"), KEY, "left_semi").dropDuplicates(KEY)
    return keyed.join(listed, KEY, "left_anti").unionByName(once).select("doc.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus: five-word shingles, similarity 0.8 or more."""
    return find_similar(read_documents(spark, data_dir))
