"""Removal of long word sequences that an earlier document already has, by fixed-block anchors.

Every document's words are cut into non-overlapping blocks of half the window length, so that each
window of ``window`` words holds a whole block. The blocks are the index. Every rolling
stretch of block length, in every document, probes it; a block that another document also has is
an anchor. The windows around anchors are then compared with those of earlier documents, which
extends each anchor to the longest exact repeat.

Index and probes are exchanged as packed 4-byte keys (a chance match only costs a needless
comparison); windows are compared by 64-bit fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import buckets
from fleetlens.llm.fingerprints import Sequence, mix, text_slices, word_hashes
from fleetlens.llm.tables import read_documents, stored


def _starts(first: np.ndarray, width: int, stride: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Windows that lie within one text: their text's number and first word, every ``stride`` words."""
    count = np.maximum(0, (np.diff(first) - width) // stride + 1)
    text = np.repeat(np.arange(len(count)), count)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return text, first[text] + number * stride


def _index_and_probe(block: int, bits: int):
    """Keys of all fixed blocks and of all rolling stretches of the texts, by bucket.

    A probe key appears once per batch, or twice if at least two texts of the batch have it.
    """

    def read(batches):
        for batch in batches:
            ids, versions = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
            for start, _, data, offsets in text_slices(batch["text"]):
                words, _, _, first = word_hashes(data, offsets)
                # Only the leading 48 bits are used; the others hold the text's place in the run.
                keys = mix(Sequence(words).windows(block)) & ~np.uint64(0xFFFF)
                text, at = _starts(first, block)
                probes = np.unique(keys[at] | text.astype(np.uint64)) & ~np.uint64(0xFFFF)
                yield len(data), (probes, np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32))
                text, at = _starts(first, block, block)
                place = (at - first[text]).astype(np.uint32)
                yield 0, (np.zeros(0, np.uint64), keys[at], ids[start + text], versions[start + text], place)

    def emit(batches):
        for probes, keys, *places in buckets.in_batches(read(batches)):
            probes = np.sort(probes)
            kept = np.ones(len(probes), bool)
            kept[2:] = probes[2:] != probes[:-2]
            probes = probes[kept]
            yield from buckets.pack(probes, bits, {"probes": buckets.short(probes, bits)}, INDEX)
            common = _twice(probes, keys)
            yield from buckets.pack_known(*(x[common] for x in places), bits, INDEX)
            keys, places = keys[~common], [x[~common] for x in places]
            columns = dict(zip(buckets.PLACE, places, strict=True)) | {"index": buckets.short(keys, bits)}
            yield from buckets.pack(keys, bits, columns, INDEX)

    return emit


INDEX = ["probes", "index", *buckets.PLACE, *buckets.KNOWN]
WINDOWS = ["key", *buckets.PLACE, *buckets.KNOWN]


def _twice(ordered: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys are at least twice in an ordered array."""
    return np.searchsorted(ordered, keys, "right") - np.searchsorted(ordered, keys, "left") > 1


def _with_known(table: pa.Table, places: list[np.ndarray], bits: int) -> pa.Table:
    known = buckets.unpack_places(table, buckets.KNOWN)
    return buckets.send_places(*(np.concatenate(x) for x in zip(places, known, strict=True)), bits)


def _anchors(bits: int):
    """Blocks of the index that at least two documents have."""

    def find(table: pa.Table) -> pa.Table:
        probes = np.sort(buckets.unpack(table, "probes", np.uint32))
        common = _twice(probes, buckets.unpack(table, "index", np.uint32))
        return _with_known(table, [x[common] for x in buckets.unpack_places(table, buckets.PLACE)], bits)

    return find


def _windows_at_anchors(window: int, block: int, bits: int):
    """Fingerprints of all windows that hold an anchor."""

    def read(batches):
        for batch in batches:
            ids, versions = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
            for start, end, data, offsets in text_slices(batch["text"]):
                words, _, _, first = word_hashes(data, offsets)
                place, text = buckets.places_of(batch["places"].slice(start, end - start).to_pylist())
                low = first[text] + np.maximum(0, place - (window - block))
                high = np.minimum(first[text] + place, first[text + 1] - window) + 1
                some = high > low
                size = len(words) + 1
                depth = np.bincount(low[some], minlength=size) - np.bincount(high[some], minlength=size)
                at = np.flatnonzero(np.cumsum(depth))
                text = np.searchsorted(first, at, "right") - 1
                keys = mix(Sequence(words).windows(window))[at]
                yield len(data), (keys, ids[start + text], versions[start + text], (at - first[text]).astype(np.uint32))

    def emit(batches):
        for keys, *places in buckets.in_batches(read(batches)):
            later, earliest = buckets.later_entries(keys, places[0])
            yield from buckets.pack_known(*(x[later] for x in places), bits, WINDOWS)
            earliest.sort()
            keys, places = keys[earliest], [x[earliest] for x in places]
            yield from buckets.pack(keys, bits, {"key": keys} | dict(zip(buckets.PLACE, places, strict=True)), WINDOWS)

    return emit


def _later_windows(bits: int):
    """Windows whose words also stand in a document with a smaller doc_id."""

    def find(table: pa.Table) -> pa.Table:
        places = buckets.unpack_places(table, buckets.PLACE)
        later, _ = buckets.later_entries(buckets.unpack(table, "key", np.uint64), places[0])
        return _with_known(table, [x[later] for x in places], bits)

    return find


def _cut(window: int):
    """Texts without the words that the given windows cover."""

    def cut(batches):
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
                words = text.encode().split()
                counts.append(len(words))
                if places:
                    place, _ = buckets.places_of([places])
                    size = len(words) + 1
                    depth = np.bincount(place, minlength=size) - np.bincount(place + window, minlength=size)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "kept_text": pa.array(kept, pa.string()),
                 "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            )

    return cut


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Texts without the word sequences that a document with a smaller doc_id already has.

    A word goes if it lies in a window of ``window`` consecutive words that also stands, word for word,
    in a document with a smaller doc_id. Windows are judged on the texts as given, not on what is
    left of them. Words are stretches without white space and stay unchanged.

    Null texts have no words. Rows that share a doc_id do not remove each other's words; rows without
    a doc_id come out whole. Other columns are ignored; an empty table gives no rows.
    Returns doc_id, kept_text (the remaining words joined by one blank), n_words and n_removed.
    """
    block = (window + 1) // 2
    bits = buckets.bucket_bits(docs)
    texts = buckets.versioned_texts(docs)
    anchors = (
        texts.where(F.col("doc_id") != buckets.NO_ID)
        .mapInArrow(_index_and_probe(block, bits), buckets.schema(INDEX))
        .groupBy("bucket")
        .applyInArrow(_anchors(bits), buckets.schema(buckets.PLACE))
    )
    anchors = stored(anchors, "anchors")
    windows = texts.join(buckets.gather_places(anchors), ["doc_id", "version"]).mapInArrow(
        _windows_at_anchors(window, block, bits), buckets.schema(WINDOWS)
    )
    later = windows.groupBy("bucket").applyInArrow(_later_windows(bits), buckets.schema(buckets.PLACE))
    return (
        texts.join(buckets.gather_places(later), ["doc_id", "version"], "left")
        .mapInArrow(_cut(window), "doc_id long, kept_text string, n_words long, n_removed long")
        .withColumn("doc_id", F.nullif("doc_id", F.lit(buckets.NO_ID)))
    )


def document_word_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without repeated stretches of 50 words, as a digest."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
