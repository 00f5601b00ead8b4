"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from fleetlens.llm import lexical_search
from tests.llm.rows import corpus, table

TERM = re.compile(lexical_search.TERM)


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in x) for x in TERM.findall(text or "")]


def brute_force(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [sum(x.values()) for _, x in counts]
    n_docs, n_terms = sum(x > 0 for x in sizes), sum(sizes)
    holders = Counter(term for _, x in counts for term in x)
    rows = set()
    for item_id, text in items:
        found = []
        for (doc_id, own), size in zip(counts, sizes, strict=True):
            m = 25 + 75 * size * n_docs // n_terms
            score = 0
            for term in terms(text):
                if own[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                    score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * m))
            if score > 0:
                found.append((-score, doc_id))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)}
    return rows


def test_search_against_brute_force(spark, monkeypatch):
    rows = corpus(seed=5, size=240)
    docs = [(row[0] + 2000 * i, row[1]) for i, row in enumerate(rows)]
    docs += [(900_000 + i, "Equal WORDS, equal score") for i in range(30)] + [(7, "é É a\x00b A1_b2 ünï")]
    items = [(i, docs[i * 9][1]) for i in range(25)]
    items += [(100, "equal words words"), (101, None), (102, "?!"), (103, "nowhere-to-be-found"), (104, "é a1 B2"), (104, "é a1 B2")]
    frame = table(spark, [(i, x, None, None, 0) for i, x in docs])
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit("x"))
    expected = brute_force(docs, sorted(set(items), key=str), 10)
    # Small blocks and few terms at once give many strata, parts of strata and blocks of items.
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(lexical_search, "ITEM_TERMS", 300)
    monkeypatch.setattr(lexical_search, "FIRST_LOOK", 4)
    found = lexical_search.search(lexical_search.build_index(frame), asked).collect()
    assert len(found) == len(expected)
    assert {tuple(x) for x in found} == expected


def test_search_without_documents_or_items(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(none), items).count() == 0
    index = lexical_search.build_index(spark.createDataFrame([(None, "a b"), (None, None), (3, "")], "doc_id long, text string"))
    assert [x.doc_id for x in lexical_search.search(index, items).collect()] == [None]
    assert lexical_search.search(index, items.where("false")).count() == 0
