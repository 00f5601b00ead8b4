"""Ranked search for the terms of given items, over an index by document length.

A term weighs more in a short document. How much depends on the document's length only through a
whole number, the normaliser m. Documents of equal m form a stratum; in it, a term's part of
the score follows from the number of times it occurs. The index therefore keeps each stratum's
documents together, with the postings of a term in groups of equal frequency: a part of the score is
worked out once per frequency, and the highest frequency of each term bounds what any document of the
stratum can score. Strata are visited from the highest bound down, and left out where the bound is
below the k-th best score found so far.

Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.fingerprints import Sequence, mix, text_slices
from fleetlens.llm.tables import read_documents, stored

#: A term is a run of letters and digits; all characters beyond ASCII count as such.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of text whose postings are kept in one row, which bounds the memory of index and search.
BLOCK_BYTES = 4 << 20
#: Terms of items that are searched for at once, which bounds what every task is sent.
ITEM_TERMS = 1 << 18
#: Stands for a missing doc_id, which comes last among equal scores.
NEVER = (1 << 63) - 1
#: Share of the index (one in so many rows) that is searched first for lower bounds of the k-th best score.
FIRST_LOOK = 64

_CODES = np.arange(256)
_IN_TERM = (_CODES >= 0x80) | np.isin(_CODES, np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
_LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES)
_HASHES = mix((_LOWER + 1).astype(np.uint64)) | np.uint64(1)


def _term_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end bytes of all terms of a run of texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_TERM[data]
    # Texts follow each other without a gap, so a term also ends where its text does.
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    here, before = inside[1:], inside[:-1]
    return np.flatnonzero(here & (~before | cut)), np.flatnonzero(before & (~here | cut))


def term_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the terms of runs of texts, and each one's text: (number of the run's first text, hashes, texts)."""
    for start, _, data, offsets in text_slices(texts):
        begin, end = _term_bounds(data, offsets)
        hashes = mix(Sequence(_HASHES[data]).stretch(begin, end) ^ (end - begin).astype(np.uint64))
        yield start, hashes, np.searchsorted(offsets, begin, "right") - 1


def _all_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    runs = [(hashes, owner + start) for start, hashes, owner in term_hashes(texts)]
    if not runs:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate([x[0] for x in runs]), np.concatenate([x[1] for x in runs])


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size."""
    return np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum()) if len(start) else start


#: A stratum's documents; its terms in order; for each term its number of frequencies; for each frequency, the
#: highest first, its value and number of documents; and the documents' places, by term and frequency.
PACKED = {"docs": np.int64, "terms": np.uint64, "frequencies": np.uint32, "frequency": np.uint32, "sizes": np.uint32, "places": np.uint32}
INDEX = ", ".join(["m long", *(f"{name} binary" for name in PACKED)])


def _index_block(rows: pa.Table) -> pa.Table:
    """The postings of some documents with the same m."""
    hashes, owner = _all_terms(rows["text"].combine_chunks())
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    # The sort is stable, so that a term's documents are in order and their repeats side by side.
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(hashes)))
    hashes, owner = hashes[at], owner[at]
    number = np.cumsum(np.concatenate([[0], hashes[1:] != hashes[:-1]]))
    order = np.lexsort((-times, number))
    number, times, owner = number[order], times[order], owner[order]
    group = np.flatnonzero(np.concatenate([[True], (number[1:] != number[:-1]) | (times[1:] != times[:-1])]))
    packed = {
        "docs": rows["doc_id"].to_numpy(),
        "terms": hashes[_firsts(hashes)],
        "frequencies": np.bincount(number[group]),
        "frequency": times[group],
        "sizes": np.diff(np.append(group, len(times))),
        "places": owner,
    }
    row = {"m": rows["m"][:1].to_pylist()} | {name: [packed[name].astype(kind).tobytes()] for name, kind in PACKED.items()}
    return pa.table({name: pa.array(value, pa.int64() if name == "m" else pa.binary()) for name, value in row.items()})


@dataclass
class LengthIndex:
    """An index of documents by length, and how many of them hold a term."""

    blocks: DataFrame
    documents: int


def _with_length(docs: DataFrame) -> DataFrame:
    """doc_id, text and the number of terms n of texts that have any."""

    def count(batches):
        for batch in batches:
            n = np.zeros(len(batch), np.int64)
            for start, end, data, offsets in text_slices(batch["text"]):
                n[start:end] = np.diff(np.searchsorted(_term_bounds(data, offsets)[0], offsets))
            yield batch.append_column("n", pa.array(n)).filter(pa.array(n > 0))

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NEVER)).alias("doc_id")
    return docs.select(doc_id, "text").mapInArrow(count, "doc_id long, text string, n long")


def build_index(docs: DataFrame) -> LengthIndex:
    """Index every whole text of ``docs`` (doc_id, text) by length.

    Null texts and texts without terms hold nothing to find. Rows without a doc_id are indexed like
    others, and a repeated row is a document of its own. Other columns are ignored.
    """
    counted = _with_length(docs)
    lengths = stored(counted.groupBy("n").agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("size")), "lengths")
    documents, terms = lengths.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum(F.col("n") * F.col("rows")), F.lit(1))).first()
    normaliser = F.expr(f"25 + (75 * n * {documents}L) div {terms}L").alias("m")
    # Large strata are dealt out over several rows of the index.
    strata = lengths.groupBy(normaliser).agg(F.ceil(F.sum("size") / BLOCK_BYTES).alias("parts"))
    placed = counted.select("doc_id", "text", normaliser).join(stored(strata, "strata"), "m")
    part = F.pmod(F.xxhash64("doc_id", "text"), F.col("parts")).alias("part")
    blocks = placed.select("doc_id", "text", "m", part).groupBy("m", "part").applyInArrow(_index_block, INDEX)
    return LengthIndex(stored(blocks, "index"), documents)


class Items:
    """The terms of some items, with the number of times each item has them."""

    def __init__(self, ids: list, texts: list[str | None]):
        hashes, owner = _all_terms(pa.array(texts, pa.string()))
        self.ids = ids
        self.terms, number = np.unique(hashes, return_inverse=True)
        order = np.lexsort((number, owner))
        owner, number = owner[order], number[order]
        at = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (number[1:] != number[:-1])])) if len(owner) else order
        #: One entry per item and term: the item, the term's number, and how often it occurs.
        self.item, self.term, self.times = owner[at], number[at], np.diff(np.append(at, len(owner)))
        self.weight = np.zeros(len(self.terms), np.int64)

    def weigh(self, holders: np.ndarray, documents: int) -> None:
        """Weights of the terms from the number of documents that hold them."""
        self.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * x + 1))) for x in holders.tolist()], np.int64)


class Block:
    """A row of the index, with the places of the asked terms in it."""

    def __init__(self, items: Items, row: dict):
        self.m = row.get("m")
        for name, kind in PACKED.items():
            if name in row:
                setattr(self, name, np.frombuffer(row[name], kind))
        few, many = sorted((self.terms, items.terms), key=len)
        place = np.minimum(np.searchsorted(many, few), len(many) - 1)
        both = np.flatnonzero(many[place] == few)
        here, asked = (both, place[both]) if few is self.terms else (place[both], both)
        frequencies = self.frequencies.astype(np.int64)
        #: Of each asked term that occurs: its number, its first frequency, and how many it has.
        self.asked, self.first, self.count = asked, (np.cumsum(frequencies) - frequencies)[here], frequencies[here]

    def holders(self) -> np.ndarray:
        """Documents that hold each asked term that occurs."""
        sums = np.concatenate([[0], np.cumsum(self.sizes.astype(np.int64))])
        return sums[self.first + self.count] - sums[self.first]

    def impact(self, times: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to the score at each frequency."""
        times = times.astype(np.int64)
        return 1_000_000_000 * times // (1000 * times + 8 * self.m)

    def bounds(self, items: Items) -> np.ndarray:
        """The highest score that a document of the stratum can have, for each item."""
        most = np.zeros(len(items.terms), np.int64)
        most[self.asked] = self.impact(self.frequency[self.first]) * items.weight[self.asked]
        total = np.zeros(len(items.ids), np.int64)
        np.add.at(total, items.item, most[items.term] * items.times)
        return total

    def scores(self, items: Items, chosen: np.ndarray) -> np.ndarray:
        """Scores of all documents for the chosen items, shape (chosen, documents)."""
        slot = np.full(len(items.ids), -1)
        slot[chosen] = np.arange(len(chosen))
        known = np.full(len(items.terms), -1)
        known[self.asked] = np.arange(len(self.asked))
        entry = np.flatnonzero((slot[items.item] >= 0) & (known[items.term] >= 0))
        term = known[items.term[entry]]
        weight = items.weight[items.term[entry]] * items.times[entry]
        group, count = _ranges(self.first[term], self.count[term]), self.count[term]
        value = np.repeat(weight, count) * self.impact(self.frequency)[group]
        size = self.sizes.astype(np.int64)
        place = _ranges((np.cumsum(size) - size)[group], size[group])
        total = np.zeros((len(chosen), len(self.docs)), np.int64)
        row = np.repeat(np.repeat(slot[items.item[entry]], count), size[group])
        np.add.at(total.reshape(-1), row * len(self.docs) + self.places[place], np.repeat(value, size[group]))
        return total


def _best(docs: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by document."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= least)
        return some[np.lexsort((docs[some], -scores[some]))][:k]
    return np.lexsort((docs, -scores))[:k]


def _search(shared: Broadcast[Items], least: np.ndarray, k: int):
    """Search rows of the index for documents that score ``least`` or more, at most k an item."""

    def visit(batches):
        items, floor = shared.value, least.copy()
        for batch in batches:
            blocks = [Block(items, row) for row in batch.to_pylist()]
            if not blocks or not len(items.terms):
                continue
            bounds = np.stack([block.bounds(items) for block in blocks])
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items.ids)
            # Each item first sees the stratum with its highest bound, then those that can still better its floor.
            first = bounds.argmax(axis=0)
            for wave in (0, 1):
                for number in np.argsort(-bounds.max(axis=1)):
                    block, now = blocks[number], (first == number) == (wave == 0)
                    asking = np.flatnonzero(now & (bounds[number] >= floor))
                    step = max(1, (1 << 21) // len(block.docs))
                    for chosen in (asking[i : i + step] for i in range(0, len(asking), step)):
                        for item, scores in zip(chosen.tolist(), block.scores(items, chosen), strict=True):
                            good = np.flatnonzero(scores >= floor[item])
                            if len(good):
                                docs = np.concatenate([found[item][0], block.docs[good]])
                                scores = np.concatenate([found[item][1], scores[good]])
                                best = _best(docs, scores, k)
                                found[item] = docs[best], scores[best]
                                if len(best) == k:
                                    floor[item] = max(floor[item], scores[best[-1]])
            sizes = [len(docs) for docs, _ in found]
            columns = [np.repeat(np.arange(len(sizes)), sizes), *(np.concatenate(x) for x in zip(*found, strict=True))]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["item", "doc_id", "score"])

    return visit


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_some(index: LengthIndex, items: Items, k: int) -> DataFrame:
    """The k best documents of a bounded number of items: item (its number), rank, doc_id, score."""
    context = index.blocks.sparkSession.sparkContext
    shared = context.broadcast(items)

    def count(batches):
        total = np.zeros(len(shared.value.terms), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(shared.value, row)
                total[block.asked] += block.holders()
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    holders = np.zeros(len(items.terms), np.int64)
    counted = index.blocks.select("terms", "frequencies", "sizes").mapInArrow(count, "term long, n long")
    for term, n in counted.groupBy("term").agg(F.sum("n")).collect():
        holders[term] = n
    items.weigh(holders, index.documents)
    weighed = context.broadcast(items)
    found = "item long, doc_id long, score long"
    least = np.ones(len(items.ids), np.int64)
    some = index.blocks.where(F.pmod(F.xxhash64("docs"), F.lit(FIRST_LOOK)) == 0)
    for item, score in _ranked(some.mapInArrow(_search(weighed, least, k), found), k).where(F.col("rank") == k).select("item", "score").collect():
        least[item] = score
    return _ranked(index.blocks.mapInArrow(_search(weighed, least, k), found), k)


def search(index: LengthIndex, items: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring documents of the index for each item (item_id, text).

    A term that df of N documents hold has the weight w = floor(1000 ln((2N + 2) / (2df + 1))). One that
    occurs tf times adds w * (10^9 tf div (1000 tf + 8m)) for each time that the item has it. Returns
    item_id, rank (from 1), doc_id and score. Only scores above 0 count; equal ones go by doc_id.

    Items are taken in blocks of a bounded number of terms. An item without terms finds nothing;
    repeated rows are one item. Other columns are ignored.
    """
    spark = index.blocks.sparkSession
    items = items.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.regexp_count("text", F.lit(TERM))), F.lit(0))).first()[0]
    parts = max(1, math.ceil(size / ITEM_TERMS))
    result = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        asked = Items([row["item_id"] for row in rows], [row["text"] for row in rows])
        names = spark.createDataFrame([(i, x) for i, x in enumerate(asked.ids)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = _search_some(index, asked, k).join(names, "item")
        result = found if result is None else result.unionByName(found)
    return result.select("item_id", F.col("rank").cast("int").alias("rank"), F.nullif("doc_id", F.lit(NEVER)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test questions."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return search(build_index(read_documents(spark, data_dir)), items)
