"""Token files against the tokenizer, their layout, and reading them in part."""

from __future__ import annotations

import glob
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from fleetlens.llm import token_files
from tests.llm.rows import corpus, table


def test_words_encode_like_whole_texts(monkeypatch):
    monkeypatch.setattr(token_files, "PIECE_BYTES", 3000)
    monkeypatch.setattr(token_files, "RUN_BYTES", 64)
    monkeypatch.setattr(token_files, "MOST_WORDS", 2000)
    dice = random.Random(2)
    signs = " \t\n  　\x85aaé'sтx1२.!😀中\x00\x1c\x7f|<>"
    texts = ["".join(dice.choices(signs, k=dice.randint(0, 40))) for _ in range(4000)]
    texts += ["a <|endoftext|> b", " <|endoftext|>x ", "don't  we'll\n\n go ", "word " * 5000, None, ""]
    definition = token_files.read_tokenizer()
    plain = Tokenizer.from_str(definition)
    found = []
    for start, end, ids, counts in token_files.load_encoder(definition).encode(pa.array(texts)):
        assert start == len(found) and end - start == len(counts)
        found += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [x.ids for x in plain.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def test_files_are_read_back_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 20_000)
    rows = [*corpus(seed=8, size=200), (None, "no id", None, None, 5), (5000, "twice", None, None, 5), (5000, "twice", None, None, 5)]
    rows = [(i, *row[1:]) if row[0] is not None and row[0] < 5000 else row for i, row in enumerate(rows)]
    path, definition = str(tmp_path / "tokens"), token_files.read_tokenizer()
    token_files.write_token_files(table(spark, rows), path, definition, end_id=2)
    plain = Tokenizer.from_str(definition)
    rows.sort(key=lambda row: -1 if row[0] is None else row[0])
    expected, corpus_ids = [], []
    for doc_id, text, *_ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, len(corpus_ids), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        corpus_ids += ids
    stored = token_files.read_token_files(spark, path)
    found = token_files.token_checksums(stored).collect()
    assert sorted(map(tuple, found), key=lambda x: x[1]) == expected
    for first, size in ((0, 10), (777, 3000), (len(corpus_ids) - 5, 5)):
        parts = sorted(token_files.read_stretch(spark, path, first, size).collect())
        assert [i for part in parts for i in part.tokens] == corpus_ids[first : first + size]

    files = glob.glob(path + "/tokens/*.parquet")
    assert len(files) > 3
    columns = {}
    for file in files:
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns |= {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["start"].encodings
    assert all(x.has_offset_index for x in columns.values()) and columns["doc_id"].has_column_index
    # Places and lengths are read without the tokens, and a doc_id reaches the page index.
    plan = stored.where("doc_id = 3").select("start")._jdf.queryExecution().executedPlan().toString()
    assert "tokens:array" not in plan and "EqualTo(doc_id,3)" in plan


def test_checksums_let_go_of_each_batch():
    held, size = [], 1 << 18

    def batches():
        before = pa.total_allocated_bytes()
        for doc_id in range(3):
            held.append(pa.total_allocated_bytes() - before)
            tokens = pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), pa.array([doc_id] * size, pa.int32()))
            rows = [pa.RecordBatch.from_arrays([pa.array([doc_id]), tokens], ["doc_id", "tokens"])]
            del tokens
            yield rows.pop()

    found = pa.Table.from_batches(token_files._with_checksums(batches(), ["doc_id"])).to_pylist()
    assert found == [{"doc_id": i, "ids_crc32": zlib.crc32(np.full(size, i, "<u4").tobytes())} for i in range(3)]
    assert max(held) < size


def test_empty_corpus(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(table(spark, []), path, token_files.read_tokenizer(), end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0
