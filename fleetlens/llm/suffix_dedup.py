"""Removal of long byte strings that an earlier document already has, with distributed suffix sorting.

Suffixes that share ``length`` bytes must meet in one task. Each string of that length picks the
smallest hash among its short substrings as its anchor; equal strings pick the same one, and
neighbouring strings mostly share theirs, so a text falls into runs of strings with one anchor.
Runs whose anchor occurs in one document only cannot repeat and stay at home. The others are sent
to their anchor's bucket, where the suffixes of all runs are sorted (see ``suffix_sort``) and
equal neighbours of a smaller doc_id mark what is removed.

An anchor at the edge of a passage that very many documents share has a different run in each. The
strings of such runs are dealt out one by one, by their own hash, so that no task gets them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import buckets
from fleetlens.llm.fingerprints import byte_windows, text_slices
from fleetlens.llm.suffix_sort import sort_suffixes
from fleetlens.llm.tables import read_documents, stored

#: Bytes of the substrings that serve as anchors.
ANCHOR = 20
#: Strings in a run at most.
RUN = 31
#: From so many runs on, a batch tells how often it has an anchor; fewer count as one.
MANY = 8
ANCHORS = ["key", *buckets.PLACE, *buckets.KNOWN, "many", "runs"]
RUNS = ["key", "string", *buckets.PLACE, *buckets.KNOWN]


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: first byte, number of strings, anchor hash, text number."""
    width = length - ANCHOR + 1
    least = byte_windows(data, ANCHOR)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    if not len(least):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64), none
    # Strings that begin in one text and end in another do not count.
    inside = np.zeros(len(least) + 1, np.int64)
    sizes = np.diff(offsets)
    full = np.flatnonzero(sizes >= length)
    inside[offsets[full]] += 1
    inside[offsets[full] + sizes[full] - length + 1] -= 1
    inside = np.cumsum(inside[:-1]) > 0
    change = np.ones(len(least), bool)
    change[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    change[offsets[full]] = True
    stop = np.flatnonzero(change | ~inside)
    count = np.diff(np.append(stop, len(least)))
    begin, count = stop[inside[stop]], count[inside[stop]]
    pieces = -(-count // RUN)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(begin, pieces) + number * RUN
    count = np.minimum(RUN, np.repeat(count, pieces) - number * RUN)
    return start, count, least[start], np.searchsorted(offsets, start, "right") - 1


def _anchors(length: int, bits: int):
    """Anchors of the texts, by bucket."""

    def read(batches):
        for batch in batches:
            ids, versions = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
            for row, _, data, offsets in text_slices(batch["text"]):
                start, _, keys, text = anchor_runs(data, offsets, length)
                yield len(data), (keys, ids[row + text], versions[row + text], (start - offsets[text]).astype(np.uint32))

    def emit(batches):
        for keys, *places in buckets.in_batches(read(batches)):
            common = _in_several(keys, places[0])
            yield from buckets.pack_known(*(x[common] for x in places), bits, ANCHORS)
            # One entry speaks for all of the batch.
            told = np.flatnonzero(common)
            shared, one, runs = np.unique(keys[told], return_index=True, return_counts=True)
            told, many = told[one], runs >= MANY
            columns = {"many": buckets.short(shared[many], bits), "runs": runs[many].astype(np.uint32)}
            yield from buckets.pack(shared[many], bits, columns, ANCHORS)
            sent = np.sort(np.concatenate([np.flatnonzero(~common), told]))
            columns = dict(zip(buckets.PLACE, (x[sent] for x in places), strict=True))
            yield from buckets.pack(keys[sent], bits, columns | {"key": buckets.short(keys[sent], bits)}, ANCHORS)

    return emit


def _in_several(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which entries have a key that at least two documents have."""
    order = np.argsort(keys, kind="stable")
    ordered, owner = keys[order], doc[order]
    first = np.ones(len(keys), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    group = np.cumsum(first) - 1
    several = np.zeros(len(keys), bool)
    several[order] = np.bincount(group, owner != owner[first][group])[group] > 0
    return several


def _leading(keys: np.ndarray, bits: int) -> np.ndarray:
    """An anchor's bucket and short key in one number."""
    return keys >> np.uint64(32 - bits)


def _common_anchors(bits: int, most_runs: int):
    """Runs whose anchor at least two documents have, and in ``crowded`` the anchors of very many runs."""

    def find(table: pa.Table) -> pa.Table:
        places = buckets.unpack_places(table, buckets.PLACE)
        keys = buckets.unpack(table, "key", np.uint32)
        common = _in_several(keys, places[0])
        known = buckets.unpack_places(table, buckets.KNOWN)
        sent = buckets.send_places(*(np.concatenate([x[common], y]) for x, y in zip(places, known, strict=True)), bits)
        sent = sent.append_column("crowded", pa.nulls(len(sent), pa.binary()))
        anchors, number = np.unique(np.concatenate([keys, buckets.unpack(table, "many", np.uint32)]), return_inverse=True)
        runs = np.concatenate([np.ones(len(keys)), buckets.unpack(table, "runs", np.uint32)])
        crowded = anchors[np.bincount(number, runs, len(anchors)) > most_runs].astype(np.uint64)
        if not len(crowded):
            return sent
        bucket = table["bucket"][0].as_py()
        row = {"bucket": bucket, "crowded": (crowded | np.uint64(bucket << 32)).tobytes()}
        return pa.concat_tables([sent, pa.Table.from_pylist([row], sent.schema)])

    return find


def _single_strings(strings: np.ndarray, doc: np.ndarray, version: np.ndarray, spans: np.ndarray, length: int) -> list[np.ndarray]:
    """Each string of the given runs as a run of its own, with its hash for a key."""
    data = strings.view(np.uint8).reshape(-1, strings.itemsize)
    run, offset = np.nonzero(np.arange(RUN) < data[:, -1:])
    single = np.zeros((len(run), strings.itemsize), np.uint8)
    single[:, :length] = np.lib.stride_tricks.sliding_window_view(data, length, axis=1)[run, offset]
    single[:, -1] = 1
    keys = byte_windows(data.ravel(), length)[run * strings.itemsize + offset]
    start = (spans[run] >> np.uint64(32)).astype(np.int64) + offset
    return [single.view(strings.dtype).ravel(), keys, doc[run], version[run], _span(start, 1, length)]


def _runs_at_anchors(length: int, bits: int, crowded: Broadcast, portion: int = 4096):
    """The bytes of all runs whose anchor other documents have, by the anchor's bucket.

    Of equal runs in a batch only those of the smallest doc_id are sent; the others are settled.
    Runs of ``crowded`` anchors are taken apart, ``portion`` at a time, and their strings sent likewise.
    """
    size = RUN + length - 1

    def read(batches):
        for batch in batches:
            ids, versions = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
            for row, end, data, offsets in text_slices(batch["text"]):
                place, text = buckets.places_of(batch["places"].slice(row, end - row).to_pylist())
                wanted = np.zeros(len(data) + 1, bool)
                wanted[offsets[text] + place] = True
                runs = anchor_runs(data, offsets, length)
                start, count, keys, text = (x[wanted[runs[0]]] for x in runs)
                padded = np.concatenate([data, np.zeros(size, np.uint8)])
                strings = np.lib.stride_tricks.sliding_window_view(padded, size)[start]
                strings[np.arange(size) >= (count + length - 1)[:, None]] = 0
                # The number of strings in the run is its last byte.
                strings = np.column_stack([strings, count.astype(np.uint8)]).view(f"V{size + 1}").ravel()
                spans = _span(start - offsets[text], count, length)
                yield len(data), (strings, keys, ids[row + text], versions[row + text], spans)

    def send(strings, keys, *places):
        columns = dict(zip(buckets.PLACE, places, strict=True)) | {"key": buckets.short(keys, bits), "string": strings}
        yield from buckets.pack(keys, bits, columns, RUNS)

    def settle(strings, keys, *places):
        """Send on the settled places; returns what is left."""
        later, earliest = buckets.later_entries(_numbered(strings), places[0])
        yield from buckets.pack_known(*(x[later] for x in places), bits, RUNS)
        earliest.sort()
        return [x[earliest] for x in (strings, keys, *places)]

    def emit(batches):
        for found in buckets.in_batches(read(batches)):
            found = yield from settle(*found)
            apart = np.isin(_leading(found[1], bits), crowded.value)
            yield from send(*(x[~apart] for x in found))
            apart = np.flatnonzero(apart)
            for low in range(0, len(apart), portion):
                strings, _, *places = (x[apart[low : low + portion]] for x in found)
                single = yield from settle(*_single_strings(strings, *places, length))
                yield from send(*single)

    return emit


def _span(start: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """First byte and end of neighbouring strings, in one number."""
    return (start.astype(np.uint64) << np.uint64(32)) | (start + count + length - 1).astype(np.uint64)


def _numbered(strings: np.ndarray) -> np.ndarray:
    """Equal strings have equal numbers."""
    column = pa.Array.from_buffers(pa.binary(strings.itemsize), len(strings), [None, pa.py_buffer(np.ascontiguousarray(strings))])
    return column.dictionary_encode().indices.to_numpy()


def _repeated_strings(strings: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For distinct runs, which of their strings also stand in a run of a smaller owner."""
    data = strings.view(np.uint8).reshape(-1, strings.itemsize)
    run, offset = np.nonzero(np.arange(RUN) < data[:, -1:])
    order, group = sort_suffixes(data.ravel(), run * strings.itemsize + offset, length)
    owner = owner[run[order]]
    least = np.minimum.reduceat(owner, np.flatnonzero(np.diff(group, prepend=-1)))
    repeated = order[owner > least[group]]
    marked = np.zeros((len(strings), RUN), bool)
    marked[run[repeated], offset[repeated]] = True
    return marked


def _repeated_spans(length: int, bits: int, portion: int = 5000):
    """Spans of a bucket's runs that also stand in a document with a smaller doc_id.

    Anchors are worked on about ``portion`` runs at a time, which bounds the sort's memory.
    """

    def find(table: pa.Table) -> pa.Table:
        known = buckets.unpack_places(table, buckets.KNOWN, np.uint64)
        places = buckets.unpack_places(table, buckets.PLACE, np.uint64)
        strings, keys = buckets.unpack(table, "string", np.dtype(f"V{RUN + length}")), buckets.unpack(table, "key", np.uint32)
        number = _numbered(strings)
        later, earliest = buckets.later_entries(number, places[0])
        # Each distinct run once; those that are their anchor's only one have nothing to meet.
        distinct, one = np.unique(number[earliest], return_index=True)
        one = earliest[one]
        _, anchor, runs = np.unique(keys[one], return_inverse=True, return_counts=True)
        several = np.flatnonzero(runs[anchor] > 1)
        several = several[np.argsort(anchor[several], kind="stable")]
        cuts = np.flatnonzero(np.diff(anchor[several], prepend=-1))
        cuts = cuts[np.unique(cuts // portion, return_index=True)[1]]
        marked = np.zeros((len(distinct), RUN), bool)
        for low, high in zip(cuts, np.append(cuts, len(several))[1:], strict=True):
            part = several[low:high]
            marked[part] = _repeated_strings(strings[one[part]], places[0][one[part]], length)
        # Every place of a run in its earliest document gets the same marks.
        at = np.searchsorted(distinct, number[earliest])
        met = marked.any(axis=1)[at]
        earliest, at = earliest[met], at[met]
        edges = np.diff(marked[at].astype(np.int8), axis=1, prepend=0, append=0)
        run, begin = np.nonzero(edges == 1)
        _, end = np.nonzero(edges == -1)
        start = (places[2][earliest[run]] >> np.uint64(32)).astype(np.int64)
        partly = [places[0][earliest[run]], places[1][earliest[run]], _span(start + begin, end - begin, length)]
        parts = zip(places, partly, known, strict=True)
        return buckets.send_places(*(np.concatenate([x[later], y, z]) for x, y, z in parts), bits)

    return find


def _cut(batches):
    """Texts without the given spans, as bytes."""
    for batch in batches:
        kept, sizes, removed, spans = [], [], [], []
        for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
            data = text.encode()
            sizes.append(len(data))
            spans.append(0)
            if places:
                place, _ = buckets.places_of([places], np.uint64)
                depth = np.bincount(place >> 32, minlength=len(data) + 1) - np.bincount(place & 0xFFFFFFFF, minlength=len(data) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                spans[-1] = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                data = np.frombuffer(data, np.uint8)[~gone].tobytes()
            kept.append(data)
            removed.append(sizes[-1] - len(data))
        yield pa.RecordBatch.from_pydict(
            {"doc_id": batch["doc_id"], "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(sizes, pa.int64()),
             "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())}
        )


def remove_repeated_bytes(docs: DataFrame, length: int = 50, most_runs: int = 2500) -> DataFrame:
    """Texts without the byte strings that a document with a smaller doc_id already has.

    Texts are UTF-8 bytes. A byte goes if it lies in a string of ``length`` bytes that also stands in a
    document with a smaller doc_id. Strings are judged on the texts as given, not on what is left of
    them, and never reach from one document into the next.

    Null texts are empty. Rows that share a doc_id do not remove each other's bytes; rows without a
    doc_id come out whole. Other columns are ignored; an empty table gives no rows.
    ``most_runs`` bounds what one anchor brings to a task, not what is found.
    Returns doc_id, kept (the remaining bytes; cuts may fall within a character), n_bytes, n_removed
    and n_spans, the number of separate stretches removed.
    """
    bits = buckets.bucket_bits(docs, buckets.BUCKET_BYTES // 4)
    texts = buckets.versioned_texts(docs)
    anchors = (
        texts.where(F.col("doc_id") != buckets.NO_ID)
        .mapInArrow(_anchors(length, bits), buckets.schema(ANCHORS))
        .groupBy("bucket")
        .applyInArrow(_common_anchors(bits, most_runs), buckets.schema([*buckets.PLACE, "crowded"]))
    )
    anchors = stored(anchors, "anchors")
    # One anchor in most_runs at most, eight bytes each.
    crowded = anchors.where("crowded is not null").select("crowded").toArrow()
    crowded = docs.sparkSession.sparkContext.broadcast(buckets.unpack(crowded, "crowded", np.uint64))
    places = buckets.gather_places(anchors.where("crowded is null").drop("crowded"))
    runs = texts.join(places, ["doc_id", "version"]).mapInArrow(
        _runs_at_anchors(length, bits, crowded), buckets.schema(RUNS)
    )
    spans = runs.groupBy("bucket").applyInArrow(_repeated_spans(length, bits), buckets.schema(buckets.PLACE))
    return (
        texts.join(buckets.gather_places(spans, np.uint64), ["doc_id", "version"], "left")
        .mapInArrow(_cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
        .withColumn("doc_id", F.nullif("doc_id", F.lit(buckets.NO_ID)))
    )


def document_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without repeated strings of 50 bytes, as a digest."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
