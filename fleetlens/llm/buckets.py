"""Packed exchange of many small keys between documents.

A row per word or byte of a corpus would cost many times its key in row overhead. The keys of a
whole batch of texts are packed instead, one row for each bucket of the key space that they fall in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.fingerprints import mix

#: Bytes of text whose keys go to one bucket, which bounds the memory of the task that gets it.
BUCKET_BYTES = 16 << 20
#: Bytes of text whose keys are packed together, which bounds the memory of the task that sends them.
BATCH_BYTES = 6 << 20


def bucket_bits(docs: DataFrame, size: int = BUCKET_BYTES) -> int:
    """Leading key bits that number the buckets, so that their number follows the size of the texts."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(math.log2(max(1, total / size))))


def in_batches(found: Iterator[tuple[int, tuple]]) -> Iterator[list[np.ndarray]]:
    """Join the arrays of neighbouring runs of texts, each given with its size in bytes."""
    waiting, size = [], 0
    for length, arrays in found:
        waiting.append(arrays)
        size += length
        if size >= BATCH_BYTES:
            yield [np.concatenate(x) for x in zip(*waiting, strict=True)]
            waiting, size = [], 0
    if waiting:
        yield [np.concatenate(x) for x in zip(*waiting, strict=True)]


def schema(names: list[str]) -> str:
    """The columns of a packed exchange."""
    return ", ".join(["bucket int", *(f"{name} binary" for name in names)])


def pack(keys: np.ndarray, bits: int, columns: dict[str, np.ndarray], names: list[str]) -> Iterator[pa.RecordBatch]:
    """One row per bucket with ``columns`` packed in binary, each bucket's entries in given order.

    Buckets are the ``bits`` leading bits of the 64-bit ``keys``. ``names`` are the columns of the
    exchange; those that are not given are null.
    """
    if not len(keys):
        return
    bucket = (keys >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    numbers, begin = np.unique(bucket[order], return_index=True)
    begin = np.append(begin, len(keys))
    packed = {"bucket": pa.array(numbers.astype(np.int32))}
    for name in names:
        packed[name] = _binary(columns[name][order], begin) if name in columns else pa.nulls(len(numbers), pa.binary())
    yield pa.RecordBatch.from_pydict(packed)


def short(keys: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits of each key after those that number its bucket."""
    return (keys >> np.uint64(32 - bits)).astype(np.uint32)


def _binary(values: np.ndarray, begin: np.ndarray) -> pa.Array:
    """Stretches of an array, from each entry of ``begin`` to the next, as binary values."""
    values = np.ascontiguousarray(values)
    offsets = pa.py_buffer(begin.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(pa.large_binary(), len(begin) - 1, [None, offsets, pa.py_buffer(values)]).cast(pa.binary())


def unpack(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """All entries of a packed column of a group of rows."""
    values = table[name].drop_null().combine_chunks()
    if not len(values):
        return np.zeros(0, kind)
    # Values lie one after the other, so their bytes need no copy.
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer((values.buffers()[2] or b"")[offsets[0] : offsets[-1]], kind) if offsets[-1] > offsets[0] else np.zeros(0, kind)


#: Columns of a place in a text: doc_id, version of the text, and the place.
PLACE = ["doc", "version", "place"]
#: The same for places that a batch could settle by itself.
KNOWN = ["known_doc", "known_version", "known_place"]


def pack_known(doc: np.ndarray, version: np.ndarray, place: np.ndarray, bits: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Settled places, dealt out by document rather than by key.

    A key that very many documents share would otherwise gather all of them in its bucket; this
    way each batch sends it once.
    """
    columns = dict(zip(KNOWN, (doc, version, place), strict=True))
    yield from pack(mix(doc.astype(np.int64).view(np.uint64)), bits, columns, names)


def unpack_places(table: pa.Table, names: list[str], kind: type = np.uint32) -> list[np.ndarray]:
    """Packed columns of doc_id, text version and place."""
    return [unpack(table, name, x) for name, x in zip(names, (np.int64, np.int64, kind), strict=True)]


def later_entries(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose key a smaller doc has too, and those of the smallest doc of each key."""
    order = np.lexsort((doc, keys))
    first = np.ones(len(keys), bool)
    first[1:] = keys[order][1:] != keys[order][:-1]
    earliest = doc[order][first][np.cumsum(first) - 1]
    return order[doc[order] > earliest], order[doc[order] == earliest]


def send_places(doc: np.ndarray, version: np.ndarray, place: np.ndarray, bits: int) -> pa.Table:
    """Places on their way back to their documents, packed by bucket of documents."""
    order = np.lexsort((version, doc))
    columns = dict(zip(PLACE, (doc[order], version[order], place[order]), strict=True))
    batches = list(pack(mix(doc[order].view(np.uint64)), bits, columns, PLACE))
    names = pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in PLACE)])
    return pa.Table.from_batches(batches, names)


def gather_places(sent: DataFrame, kind: type = np.uint32) -> DataFrame:
    """One row per document and text version with all its places (as many as its text is long at most)."""

    def gather(table: pa.Table) -> pa.Table:
        doc, version, place = unpack_places(table, PLACE, kind)
        order = np.lexsort((version, doc))
        doc, version, place = doc[order], version[order], place[order]
        first = np.ones(len(doc), bool)
        first[1:] = (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])
        begin = np.flatnonzero(first)
        return pa.table({"doc_id": doc[begin], "version": version[begin], "places": _binary(place, np.append(begin, len(doc)))})

    return sent.groupBy("bucket").applyInArrow(gather, "doc_id long, version long, places binary")


def places_of(values: list[bytes | None], kind: type = np.uint32) -> tuple[np.ndarray, np.ndarray]:
    """The gathered places of several texts in one array, and each one's text number."""
    values = [x or b"" for x in values]
    sizes = [len(x) // np.dtype(kind).itemsize for x in values]
    return np.frombuffer(b"".join(values), kind).astype(np.int64), np.repeat(np.arange(len(values)), sizes)


#: Stands for a missing doc_id in joins. Such rows have no place in the order and lose nothing.
NO_ID = -(1 << 63)


def versioned_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, version, text) with no nulls, so that all joins with places share one exchange of texts.

    The version, a hash of the text, keeps rows apart that repeat a doc_id with another text.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.xxhash64("text").alias("version"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
