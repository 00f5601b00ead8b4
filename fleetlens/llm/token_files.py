"""Token ids of a corpus in Parquet files that can be read in part.

Documents lie in order of their doc_id. Ids are stored as lists in dictionary encoding, two bytes an
id for a vocabulary of up to 65,536; places and lengths are delta-encoded. Small pages with an index let
a reader fetch the tokens of a few documents, or lengths and places without any tokens.

Each file numbers its tokens from 0. A second, small table holds the number of tokens in each file, from
which readers get the place of a document in the whole corpus.
"""

from __future__ import annotations

import itertools
import math
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetlens.llm.fingerprints import text_slices
from fleetlens.llm.tables import read_documents
from fleetlens.session import work_dir

#: Bytes of text in one file.
SHARD_BYTES = 64 << 20
#: Bytes of text whose words are encoded together, and of words handed to the tokenizer as one.
PIECE_BYTES, RUN_BYTES = 4 << 20, 1 << 12
#: Such runs encoded at once; the tokenizer's own results take far more memory than the ids.
MOST_RUNS = 64
#: Words whose ids a process remembers.
MOST_WORDS = 1 << 19
#: Row groups of 32 MB, and pages small enough to skip most of a group.
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(128 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
}


class WordEncoder:
    """A tokenizer that encodes each distinct word of a batch once.

    A byte-level vocabulary never joins a blank to the character before it unless that is white space
    too, so texts can be cut there. Tokenizers of other kinds get whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        splitter = self.tokenizer.pre_tokenizer
        self.by_word = (
            isinstance(splitter, ByteLevel) and splitter.use_regex and not splitter.add_prefix_space and self.tokenizer.normalizer is None
        )
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_list(pa.int32()))
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        #: Bytes that each id stands for; this kind of vocabulary spells every byte as one character.
        self.size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.size[list(vocabulary.values())] = [len(x) for x in vocabulary]
        for number, token in self.tokenizer.get_added_tokens_decoder().items():
            self.size[number] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Runs of texts: first row, end row, all their ids, and the number of ids of each text."""
        for start, end, data, offsets in text_slices(texts, PIECE_BYTES):
            if self.by_word:
                yield start, end, *self._encode_words(data, offsets)
            else:
                found = self.tokenizer.encode_batch_fast([x or "" for x in texts[start:end].to_pylist()], add_special_tokens=False)
                yield start, end, np.array([i for x in found for i in x.ids], np.int32), np.array([len(x.ids) for x in found])

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = np.append(_cuts(data), False)
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        # A single text can be far longer than a piece.
        pieces = np.unique(np.searchsorted(bounds, np.arange(0, len(data) + PIECE_BYTES, PIECE_BYTES)))
        pieces = np.append(pieces[pieces < len(bounds) - 1], len(bounds) - 1)
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for low, high in itertools.pairwise(pieces.tolist()):
            words = pa.LargeStringArray.from_buffers(high - low, pa.py_buffer(bounds[low : high + 1]), pa.py_buffer(data))
            words = words.dictionary_encode()
            found = self._look_up(words.dictionary).take(words.indices)
            ids.append(found.flatten().to_numpy())
            counts.append(found.value_lengths().to_numpy())
        ends = np.cumsum(np.concatenate(counts))
        return np.concatenate(ids), np.diff(ends[np.searchsorted(bounds, offsets)])

    def _look_up(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """The ids of distinct words, of which only those not met lately are encoded."""
        if len(self.words) > MOST_WORDS:
            self.words, self.ids = self.words[:0], self.ids[:0]
        place = pc.index_in(words, value_set=self.words)
        new = words.filter(place.is_null())
        if len(new):
            ids, sizes = self._encode_distinct(new)
            lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)])), pa.array(ids))
            self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, lists])
            place = pc.index_in(words, value_set=self.words)
        return self.ids.take(place)

    def _encode_distinct(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has."""
        offsets = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)[: offsets[-1]]
        # Words are handed over in long runs, parted only where a word could grow into the next.
        alone = ~np.append(_cuts(data), False)[offsets]
        alone[1:] |= np.diff(offsets // RUN_BYTES) > 0
        alone[-1] = True
        bounds = offsets[alone]
        runs = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).to_pylist()
        found = [np.zeros(0, np.int32)]
        for low in range(0, len(runs), MOST_RUNS):
            found += [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(runs[low : low + MOST_RUNS], add_special_tokens=False)]
        ids = np.concatenate(found)
        return ids, np.diff(np.searchsorted(np.cumsum(self.size[ids]), offsets, "right"))


def _cuts(data: np.ndarray) -> np.ndarray:
    """Whether a text can be cut before each byte: at blanks after a character that is surely none.

    Such characters are the visible ones of ASCII and those of two bytes from U+00C0 on.
    """
    before = np.concatenate([np.full(2, 0x20, np.uint8), data])[: len(data) + 1]
    last, first = before[1:], before[:-1]
    visible = ((last > 0x20) & (last < 0x7F)) | ((last >= 0x80) & (first >= 0xC3) & (first <= 0xDF))
    return (data == 0x20) & visible


@cache
def load_encoder(definition: str) -> WordEncoder:
    """The encoder, built once in each process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


ENCODED = "shard int, doc_id long, start long, n_tokens long, tokens array<int>"


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) into token files in the folder ``path``.

    ``definition`` is the content of a file of the tokenizers library. Each document ends with ``end_id``;
    null and empty texts hold nothing else. Rows without a doc_id come first, and rows that repeat
    one are kept, in order of a hash of their text. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches):
        encoder, shard, place = load_encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, end, ids, counts in encoder.encode(batch["text"]):
                ends = np.cumsum(counts)
                sizes = counts + 1
                first = place + np.cumsum(sizes) - sizes
                place += int(sizes.sum())
                tokens = np.insert(ids, ends, end_id)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(tokens, pa.int32()))
                # A slice would keep the memory of the whole batch.
                doc_id = batch["doc_id"].take(pa.array(np.arange(start, end)))
                columns = [pa.array(np.full(end - start, shard), pa.int32()), doc_id, pa.array(first), pa.array(sizes), lists]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "start", "n_tokens", "tokens"])
            del batch

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = F.xxhash64("text").alias("version")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), order, "text")
    rows = rows.repartitionByRange(math.ceil(size / SHARD_BYTES) or 1, "doc_id", "version").sortWithinPartitions("doc_id", "version")
    rows.select("doc_id", "text").mapInArrow(encode, ENCODED).write.options(**LAYOUT).parquet(f"{path}/tokens")
    shards = docs.sparkSession.read.schema(ENCODED).parquet(f"{path}/tokens").groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before")
    shards.select("shard", before).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and tokens of every document.

    Only the columns that are asked for are read, and a filter on doc_id skips pages.
    """
    rows = spark.read.schema(ENCODED).parquet(f"{path}/tokens")
    shards = spark.read.schema("shard int, before long").parquet(f"{path}/shards")
    return rows.join(shards, "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "tokens"
    )


def read_stretch(spark: SparkSession, path: str, first: int, size: int) -> DataFrame:
    """The ids of a stretch of the corpus: start, and the tokens from there that lie in the stretch."""
    end = first + size
    rows = read_token_files(spark, path).where((F.col("start") < end) & (F.col("start") + F.col("n_tokens") > first))
    skipped = F.greatest(F.lit(first) - F.col("start"), F.lit(0))
    inside = F.slice("tokens", (skipped + 1).cast("int"), (F.least(F.lit(end), F.col("start") + F.col("n_tokens")) - F.col("start") - skipped).cast("int"))
    return rows.select((F.col("start") + skipped).alias("start"), inside.alias("tokens"))


def _with_checksums(batches: Iterator[pa.RecordBatch], others: list[str]) -> Iterator[pa.RecordBatch]:
    """The columns ``others`` of each batch and the checksums of its tokens; no batch is kept longer than needed."""
    for batch in batches:
        tokens = batch["tokens"]
        # Ids are read in place; a copy would double the memory of a batch.
        ids = tokens.flatten().to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False))])
        sums = [zlib.crc32(np.ascontiguousarray(ids[a:b], "<u4")) for a, b in itertools.pairwise(ends.tolist())]
        # The small columns are copied, so that they do not keep the memory of the whole batch.
        kept = [batch[x].take(pa.array(np.arange(len(sums)))) for x in others]
        del batch, tokens, ids
        yield pa.RecordBatch.from_arrays([*kept, pa.array(sums, pa.int64())], [*others, "ids_crc32"])


def token_checksums(rows: DataFrame) -> DataFrame:
    """Replace the column ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers."""
    others = [x for x in rows.columns if x != "tokens"]
    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in rows.select(*others).dtypes), "ids_crc32 long"])
    return rows.select(*others, "tokens").mapInArrow(lambda batches: _with_checksums(batches, others), schema)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None = None) -> str:
    with open(path or tokenizer_path(), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of each document lie in the corpus, with a checksum, as read back from token files."""
    path = work_dir(spark, "tokens")
    write_token_files(read_documents(spark, data_dir), path, read_tokenizer(), end_id=2)
    return token_checksums(read_token_files(spark, path))
