"""Removal of repeated and nearly repeated lines by an exact set-similarity join.

A line is its set of words. Lines with the same set are matched by a hash of it. For the rest, words
are ordered from rare to frequent. Two lines as similar as the threshold share a word among the first
few of each (prefix filter), are of similar length (length filter), and have enough words from the
shared one on (positional filter). A bitmap of each set, in which a word flips one bit, bounds how many
words differ. Pairs that pass are compared word by word, and the later line goes.

Lines are first compared with the earliest line on each list of a rare word only. Those that match,
which is nearly all of a large group of near copies, are settled; only the others meet whole lists.
Lists of one or two lines need no second look.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import SPACES, read_documents, stored

#: Words are counted in this many hash classes, which is enough to order them by rarity.
CLASSES = 1 << 15
#: Stands for a missing doc_id, which comes last.
NEVER = (1 << 63) - 1
#: All joins with texts have this key and so share one exchange of them.
KEY = ["doc_id", "row"]


def line_words(line: Column) -> Column:
    """The words of a line, in order."""
    return F.array_remove(F.split(line, SPACES), "")


def _class(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 49).cast("int")


def _texts(docs: DataFrame, *more: Column) -> DataFrame:
    """(doc_id, row, text) without nulls, and ``more``; ``row`` keeps apart rows that repeat a doc_id with another text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NEVER)).alias("doc_id"),
        F.hash("doc_id", text).alias("row"),
        text.alias("text"),
        *more,
    )


def _signed(x: int) -> int:
    """A 64-bit pattern as a long."""
    return x - (1 << 64) if x >> 63 else x


def rarity_masks(texts: DataFrame) -> Column:
    """What turns a word's hash into its code by exclusive or, for each hash class, as a constant array of CLASSES numbers.

    It puts the rank of the class, the rarest first, in the place of the class. The highest bit is
    flipped, because longs sort by sign.
    """
    words = texts.select(F.explode(line_words(F.col("text"))).alias("word"))
    counts = dict(words.groupBy(_class(F.xxhash64("word"))).count().collect())
    rank = dict(zip(sorted(range(CLASSES), key=lambda x: (counts.get(x, 0), x)), range(CLASSES), strict=True))
    masks = (_signed((rank[x] ^ x ^ CLASSES // 2) << 49) for x in range(CLASSES))
    return F.split(F.lit(" ".join(map(str, masks))), " ").cast("array<long>")


def _signed_lines(texts: DataFrame, masks: Column, threshold: float) -> DataFrame:
    """Each line with words: its place, number of distinct words, hash of the set, bitmap, and prefix.

    A word's code is its rarity, then its hash, so that codes sort from rare to frequent. A line too
    short to be similar to another set of words has no prefix.
    """
    hashes = F.array_distinct(F.transform(line_words(F.col("line")), lambda word: F.xxhash64(word)))
    # Arrays that cannot hold nulls sort much faster.
    codes = F.transform(hashes, lambda x: x.bitwiseXOR(F.coalesce(F.get(masks, _class(x)), F.lit(0))))
    n = F.size("codes")
    prefix = F.slice("codes", 1, n - F.ceil(n * threshold - 1e-9).cast("int") + 1)
    prefix = F.when(n >= (n + 1) * threshold - 1e-9, prefix).when(n - 1 >= n * threshold - 1e-9, prefix)
    bit = F.expr("aggregate(codes, 0L, (bits, code) -> bits ^ shiftleft(1L, cast(code & 63 as int)))")
    return (
        texts.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .select(
            F.struct("doc_id", "row", "line_no").alias("at"),
            F.sort_array(codes).alias("codes"),
        )
        .select(
            "at",
            n.alias("n"),
            F.xxhash64("codes").alias("words"),
            bit.alias("bits"),
            F.transform(prefix, lambda x: F.shiftright(x, 32).cast("int")).alias("prefix"),
        )
    )


def _may_match(threshold: float) -> Column:
    """Whether lines x and y (at, n, i, bits), which share a word of their prefixes, can be similar, and y is earlier.

    ``i`` is the shared word's place. These are the length, positional and bitmap filters.
    """
    x, y = F.col("x"), F.col("y")
    needed = F.ceil((x["n"] + y["n"]) * (threshold / (1 + threshold)) - 1e-9)
    return (
        (y["at"] < x["at"])
        & (F.least(x["n"], y["n"]) >= F.greatest(x["n"], y["n"]) * threshold - 1e-9)
        & (F.least(x["n"] - x["i"], y["n"] - y["i"]) >= needed)
        & (F.bit_count(x["bits"].bitwiseXOR(y["bits"])) <= x["n"] + y["n"] - 2 * needed)
    )


def _pairs(met: DataFrame, threshold: float) -> DataFrame:
    """Places of the lines x and y that met on a list and may be similar."""
    return met.where(_may_match(threshold)).select(F.col("x.at").alias("x"), F.col("y.at").alias("y")).distinct()


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The later lines (column x) of those pairs whose words are similar enough.

    Only texts named in a pair are exchanged.
    """
    named = pairs.select(F.explode(F.array("x", "y")).alias("at")).select("at.doc_id", "at.row").distinct()
    texts = texts.join(stored(named, "named"), KEY, "left_semi")
    asked = pairs.select("y").distinct().groupBy("y.doc_id", "y.row").agg(F.collect_list("y").alias("ys"))
    lines = texts.join(asked, KEY).select(F.split("text", "\n").alias("lines"), F.explode("ys").alias("y"))
    lines = lines.select("y", F.get("lines", F.col("y.line_no")).alias("earlier")).dropDuplicates(["y"])
    asking = (
        pairs.join(lines, "y").groupBy("x.doc_id", "x.row").agg(F.collect_list(F.struct("x", "earlier")).alias("xs"))
    )
    both = texts.join(asking, KEY).select(F.split("text", "\n").alias("lines"), F.explode("xs").alias("pair"))
    both = both.select(
        "pair.x",
        F.array_distinct(line_words(F.get("lines", F.col("pair.x.line_no")))).alias("a"),
        F.array_distinct(line_words(F.col("pair.earlier"))).alias("b"),
    )
    common = F.size(F.array_intersect("a", "b"))
    return both.where(common >= (F.size("a") + F.size("b") - common) * threshold - 1e-9).select("x").distinct()


def repeated_lines(texts: DataFrame, threshold: float) -> DataFrame:
    """(doc_id, row, removed) with the numbers of the lines that repeat an earlier line."""
    lines = stored(_signed_lines(texts, rarity_masks(texts), threshold), "lines")
    firsts = [F.first(name).alias(name) for name in ("bits", "prefix")]
    sets = stored(lines.groupBy("words", "n").agg(F.min("at").alias("first"), F.count("*").alias("copies"), *firsts), "sets")
    copied = sets.where("copies > 1").select("words", "n", "first")
    same = lines.join(copied, ["words", "n"]).where(F.col("at") > F.col("first")).select("at")

    listed = sets.select(F.col("first").alias("at"), "n", "bits", F.posexplode("prefix").alias("i", "word"))
    listed = listed.select("word", F.struct("at", "n", "i", "bits").alias("x"))
    lists = listed.groupBy("word").agg(F.min("x").alias("y"), F.count("*").alias("size")).where("size > 1")
    listed = stored(listed.join(lists, "word"), "lists")
    settled = stored(_verified(stored(_pairs(listed, threshold), "first_pairs"), texts, threshold), "settled")
    long_lists = listed.where("size > 2").select("word", "x")
    open_lines = long_lists.withColumn("at", F.col("x.at")).join(settled.withColumnRenamed("x", "at"), "at", "left_anti")
    pairs = stored(_pairs(open_lines.join(long_lists.withColumnRenamed("x", "y"), "word"), threshold), "pairs")
    rest = _verified(pairs, texts, threshold)
    return (
        same.unionByName(settled.withColumnRenamed("x", "at")).unionByName(rest.withColumnRenamed("x", "at"))
        .groupBy("at.doc_id", "at.row")
        .agg(F.collect_set("at.line_no").alias("removed"))
    )


def _cut(texts: DataFrame, threshold: float) -> DataFrame:
    """Add the columns ``lines``, ``removed`` and ``kept_text`` to texts with doc_id, row and text."""
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    return (
        texts.join(repeated_lines(texts.select(*KEY, "text"), threshold), KEY, "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn(
            "kept_text",
            F.when(F.col("removed").isNull(), F.col("text")).otherwise(
                F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
            ),
        )
    )


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Texts without the lines that repeat, or nearly repeat, an earlier line.

    Lines are compared by their sets of words; a line goes if an earlier one, in order of doc_id and
    line, has a Jaccard similarity of ``threshold`` or more, judged on the texts as given. Lines
    without words stay.

    Null texts count as one empty line. Documents without a doc_id come last in the order. Rows that
    repeat a doc_id and its text are one document. Other columns are ignored; an empty table gives no
    rows. Returns doc_id, text (what is left), n_lines and n_removed.
    """
    return _cut(_texts(docs), threshold).select(
        F.nullif("doc_id", F.lit(NEVER)).alias("doc_id"),
        F.col("kept_text").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    )


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """The documents, with all their columns, without lines that repeat an earlier one.

    Documents of which no word is left go; a column ``n_chars`` is set to the new length.
    """
    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text"), F.lit(0).alias("")).alias("given")
    left = _cut(_texts(docs, others), threshold).where(F.col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
    changed = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return left.select(*(changed.get(name, F.col(f"given.`{name}`")).alias(name) for name in docs.columns))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document repeat earlier ones, and a digest of what is left."""
    return remove_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
