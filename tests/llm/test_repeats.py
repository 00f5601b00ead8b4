"""Byte, word, line and document deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import buckets, exact_dedup, line_dedup, similarity_join, substring_dedup, suffix_dedup
from fleetlens.llm.suffix_sort import sort_suffixes
from tests.llm.rows import SCHEMA, corpus, table, words


def repeated(sequences: dict, width: int) -> dict:
    """Places that lie in a window which also stands in a sequence of a smaller key."""
    first: dict = {}
    for key in sorted(sequences):
        for i in range(len(sequences[key]) - width + 1):
            first.setdefault(tuple(sequences[key][i : i + width]), key)
    return {
        key: {j for i in range(len(own) - width + 1) if first[tuple(own[i : i + width])] < key for j in range(i, i + width)}
        for key, own in sequences.items()
    }


def test_suffixes_are_sorted_and_grouped():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[1000:2000] = data[:1000]
    at = rng.permutation(2900)
    order, group = sort_suffixes(data, at, 50)
    texts = [data[i : i + 50].tobytes() for i in at[order]]
    assert sorted(order.tolist()) == list(range(len(at)))
    assert texts == sorted(texts)
    assert all((a == b) == (x == y) for a, b, x, y in zip(texts, texts[1:], group, group[1:], strict=False))


@pytest.mark.parametrize(("length", "most_runs"), [(30, 2500), (50, 2500), (50, 1)])
def test_repeated_bytes_go_from_later_documents(spark, length, most_runs):
    rows = corpus()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    gone = repeated(texts, length)
    found = {r.doc_id: r for r in suffix_dedup.remove_repeated_bytes(table(spark, rows), length, most_runs).collect()}
    assert len(found) == len(rows)
    for key, text in texts.items():
        spans = sum(i - 1 not in gone[key] for i in gone[key])
        kept = bytes(x for i, x in enumerate(text) if i not in gone[key])
        assert (found[key].n_bytes, found[key].n_removed, found[key].n_spans) == (len(text), len(gone[key]), spans)
        assert bytes(found[key].kept) == kept


def test_no_task_gets_all_edges_of_a_common_passage(spark, monkeypatch):
    dice = random.Random(6)
    passage = "All of these documents hold this passage, and each goes on in its own way: "
    rows = [(i, passage + "".join(dice.choices("abcdefgh", k=50))) for i in range(3000)]
    whole = suffix_dedup._repeated_spans

    def watched(length, bits):
        def find(runs):
            assert np.unique(buckets.unpack(runs, "key", np.uint32), return_counts=True)[1].max(initial=0) <= 2500
            return whole(length, bits)(runs)

        return find

    monkeypatch.setattr(suffix_dedup, "_repeated_spans", watched)
    found = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    gone = repeated({i: text.encode() for i, text in rows}, 50)
    assert {r.doc_id: r.n_removed for r in found} == {i: len(x) for i, x in gone.items()}


@pytest.mark.parametrize("window", [7, 50])
def test_repeated_words_go_from_later_documents(spark, window):
    rows = corpus(seed=4)
    texts = {r[0]: words(r[1]) for r in rows}
    gone = repeated(texts, window)
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(table(spark, rows), window).collect()}
    assert len(found) == len(rows)
    for key, own in texts.items():
        assert found[key].n_removed == len(gone[key])
        assert found[key].kept_text == " ".join(x for i, x in enumerate(own) if i not in gone[key])


def test_repeated_words_are_found_with_very_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(buckets, "bucket_bits", lambda *_: 18)
    text = " ".join(f"w{i}" for i in range(300))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in substring_dedup.remove_repeats(docs).collect()} == {1: 0, 2: 300}


def test_rows_without_doc_id_or_with_a_repeated_one(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (5, text + " more"), (9, text)], "doc_id long, text string")
    left = [(r.doc_id, r.n_removed) for r in substring_dedup.remove_repeats(docs).collect()]
    assert sorted(left, key=str) == sorted([(None, 0), (5, 0), (5, 0), (5, 0), (9, 60)], key=str)
    left = [(r.doc_id, r.n_removed > 0) for r in suffix_dedup.remove_repeated_bytes(docs).collect()]
    assert sorted(left, key=str) == sorted([(None, False), (5, False), (5, False), (5, False), (9, True)], key=str)
    assert {r.doc_id for r in similarity_join.find_similar(docs).collect()} == {5, 9}


def test_copies_have_the_longest_text_for_keeper(spark):
    rows = [*corpus(), (2000, "a b\tc", None, None, 0), (2001, "abc", None, None, 0), (1999, "a\nb c", None, None, 0)]
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", r[1] or "")].append((-len(r[1] or ""), r[0]))
    found = {r.doc_id: r for r in exact_dedup.find_copies(table(spark, rows), fan_in=2).collect()}
    assert len(found) == len(rows)
    for text, members in groups.items():
        for _, key in members:
            assert (found[key].keep_id, found[key].group_size) == (min(members)[1], len(members))
            assert found[key].kept == (key == min(members)[1])
            assert found[key].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_copies(table(spark, rows)).count() == len(groups)


def test_kept_rows_without_doc_id_or_with_a_repeated_one(spark):
    rows = [(None, "only here"), (1, "a b"), (5, "ab"), (5, "other")]
    left = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in left.collect()} == {(None, "only here"), (1, "a b"), (5, "other")}


def test_similar_documents_and_their_links(spark):
    rows = corpus(seed=8, size=120)
    sets = {}
    for r in rows:
        own = words(r[1])
        sets[r[0]] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    links = {a: {b for b, y in sets.items() if a != b and x and len(x & y) >= 0.8 * len(x | y)} for a, x in sets.items()}
    group = {key: key for key in sets}
    for _ in sets:
        group = {key: min([group[key], *(group[x] for x in links[key])]) for key in sets}
    for parts in (600, 3):  # large blocks are compared in parts
        found = similarity_join.find_similar(table(spark, rows), part_texts=parts).collect()
        assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {k: (group[k], len(links[k])) for k in sets}
    kept = similarity_join.keep_one_of_each_group(table(spark, rows))
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(group.values())


def test_similar_documents_with_a_repeated_doc_id(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, one), (1, one), (1, one + "  "), (2, two), (3, two + " more"), (3, three), (4, three), (5, ""), (5, ""), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("version", F.lit("x"))
    found = sorted(tuple(r) for r in similarity_join.find_similar(docs).collect())
    assert found == [(1, 1, 2)] * 3 + [(2, 2, 1), (3, 2, 1), (3, 3, 1), (4, 3, 1), (5, 5, 0), (5, 5, 0)]
    kept = similarity_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    left = Counter((r.doc_id, r.text.strip()) for r in kept.collect())
    assert left == Counter([(1, one), (2, two), (3, three), (5, ""), (None, one)])


def test_later_similar_lines_go(spark):
    rows = corpus(seed=5)
    seen: list[set] = []
    expected = {}
    for key, text in sorted((r[0], r[1]) for r in rows):
        kept = []
        for line in (text or "").split("\n"):
            own = set(words(line))
            if not own or not any(len(own & x) >= 0.9 * len(own | x) - 1e-9 for x in seen):
                kept.append(line)
            if own:
                seen.append(own)
        expected[key] = "\n".join(kept)
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table(spark, rows)).collect()}
    assert found == expected
    docs = table(spark, rows)
    whole = line_dedup.drop_repeated_lines(docs)
    assert whole.columns == docs.columns
    assert {r.doc_id: r.text for r in whole.collect()} == {k: x for k, x in expected.items() if words(x)}


def test_word_codes_sort_from_rare_to_frequent(spark):
    text = " ".join(f"w{i}" for i in range(30) for _ in range(i + 1))
    masks = line_dedup.rarity_masks(spark.createDataFrame([(text,)], "text string"))
    hashed = F.xxhash64("word")
    code = hashed.bitwiseXOR(F.get(masks, line_dedup._class(hashed)))
    # The last word is in no text and so the rarest.
    found = spark.createDataFrame([(f"w{i}",) for i in range(31)], "word string").orderBy(code)
    assert [r.word for r in found.collect()] == ["w30", *(f"w{i}" for i in range(30))]


@pytest.mark.parametrize(
    "operator",
    [
        suffix_dedup.remove_repeated_bytes,
        substring_dedup.remove_repeats,
        exact_dedup.find_copies,
        similarity_join.find_similar,
        line_dedup.remove_repeated_lines,
    ],
)
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
