"""Small corpora made up for the tests, with the odd rows that real ones have."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SPACES = "\x20\x09\x0a\x0b\x0c\x0d"


def words(text: str | None) -> list[str]:
    """Words as the operators see them: only ASCII white space parts them."""
    for space in SPACES[1:]:
        text = (text or "").replace(space, " ")
    return [x for x in text.split(" ") if x]


def corpus(seed: int = 3, size: int = 60) -> list[tuple]:
    """Invented texts with copies, near copies, shared passages, repeated lines and odd rows."""
    dice = random.Random(seed)
    stock = ["".join(dice.choices("abcdeéßж", k=dice.randint(1, 7))) for _ in range(400)]
    passage = " ".join(dice.choices(stock, k=70))
    texts: list[str | None] = []
    for i in range(size):
        kind = i % 6
        text = "\n".join(" ".join(dice.choices(stock, k=dice.randint(1, 40))) for _ in range(dice.randint(1, 6)))
        if kind == 1:
            text = texts[dice.randrange(i)] or ""
        elif kind == 2:
            own = text.split(" ")
            text = " ".join([*own[:5], passage, *own[5:]])
        elif kind == 3:
            old = (texts[dice.randrange(i)] or "a b").split(" ")
            old[dice.randrange(len(old))] = "changed"
            text = " ".join(old)
        texts.append(text)
    texts += [None, "", " \t\n", "x", "ab " * 300, "aaaa" * 100, "\x1funit\xa0blank " * 20, "\n\n" + passage, "😀 " * 80]
    return [(i * 7 % 1009, x, ("en", "de", None)[i % 3], ("s0", "s1", None)[i % 3], len(x or "")) for i, x in enumerate(texts)]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The rows with columns whose names the operators use inside, and others that are null."""
    from pyspark.sql import functions as F

    clashing = {name: F.lit(None).cast("string") for name in ("words", "key", "row", "part", "tokens", "blob", "copies", "score")}
    return spark.createDataFrame(rows, SCHEMA).withColumns(clashing)
