"""Mixing a corpus to target weights by hierarchical token budgets.

Documents hang on the leaves of a tree such as domain, language, source. A token budget runs down
the tree: each node splits its budget among its children by weight. A child that cannot use its
share (it has too few tokens, even when repeated) leaves the rest to its siblings, and
only what all of them together cannot use goes to the parent's own siblings. Each leaf then takes
whole passes (epochs) over its documents and, for the rest of its budget, a prefix of one more epoch
in a seeded random order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import SPACES, read_documents, stored, text_or_empty

#: Parts that a leaf's random order is cut into to find where its prefix ends.
PARTS = 4096


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SPACES.replace("[", "[^") + "+")).cast("long")


def _weight(levels: Sequence[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    """The weight of a node: the one given for its path, else 1."""
    chosen = F.lit(1.0)
    for path, weight in weights.items():
        if len(path) == len(levels):
            same = [F.col(name) == value for name, value in zip(levels, path, strict=True)]
            chosen = F.when(reduce(Column.__and__, same), F.lit(float(weight))).otherwise(chosen)
    return chosen


def leaf_budgets(
    supply: DataFrame,
    levels: Sequence[str],
    weights: Mapping[tuple[str, ...], float],
    budget: float,
    max_epochs: int,
) -> DataFrame:
    """Token budget of every leaf; ``supply`` has the level columns and ``tokens`` per leaf.

    A leaf can use at most ``max_epochs`` times its tokens, and a node of weight 0 nothing.
    """
    nodes = supply.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    by_depth = []
    for depth in range(len(levels), 0, -1):
        path = list(levels[:depth])
        nodes = nodes.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(path, weights))
        nodes = nodes.withColumn("capacity", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0))
        by_depth.append((path, nodes))
    given = by_depth[-1][1].agg(F.least(F.sum("capacity"), F.lit(float(budget))).alias("budget"))
    for path, nodes in reversed(by_depth):
        parent = path[:-1]
        nodes = nodes.join(given, parent) if parent else nodes.join(F.broadcast(given))
        family = Window.partitionBy(*parent)
        # Siblings in the order in which they run out as the common level (tokens per weight) rises.
        runs_out = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
        before = family.orderBy("runs_out", path[-1]).rowsBetween(Window.unboundedPreceding, -1)
        spent = F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
        passed = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        nodes = (
            nodes.withColumn("runs_out", runs_out)
            .withColumn("left", F.sum("weight").over(family) - passed)
            .withColumn("full", (F.col("weight") <= 0) | (F.col("budget") - spent >= F.col("runs_out") * F.col("left")))
            .withColumn("rest", F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(family))
            .withColumn("shared", F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(family))
        )
        own = F.when(F.col("full"), F.col("capacity")).otherwise(F.col("rest") * F.col("weight") / F.col("shared"))
        given = nodes.select(*path, F.greatest(F.lit(0.0), own).alias("budget"))
    return given


def _order(seed: int, epoch: Column) -> Column:
    """A document's place in the random order of an epoch, as a whole number from 0 to 2**62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col("doc_id")), 2)


def plan_mix(
    rows: DataFrame,
    levels: Sequence[str],
    weights: Mapping[tuple[str, ...], float],
    share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """For each leaf, the number of whole epochs and the last place taken of the next one.

    ``rows`` holds doc_id, the level columns and ``tokens``. No leaf is sorted whole: token totals
    over ``PARTS`` stretches of the random order show in which stretch the prefix ends, and only
    that one is sorted.
    """
    levels = list(levels)
    supply = stored(rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), "supply")
    total = supply.agg(F.sum("tokens")).first()[0] or 0
    leaves = (
        leaf_budgets(supply, levels, weights, share * total, max_epochs)
        .join(supply, levels)
        .withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
        .withColumn("rest", F.floor(F.col("budget") - F.col("epochs") * F.col("tokens") + 1e-6))
        .select(*levels, "epochs", "rest")
    )
    leaves = stored(leaves, "leaves")
    part = F.floor(F.col("place") / F.lit((1 << 62) // PARTS))
    placed = rows.join(leaves, levels).withColumn("place", _order(seed, F.col("epochs"))).withColumn("part", part)
    along = Window.partitionBy(*levels).orderBy("part")
    ends = (
        placed.groupBy(*levels, "part", "rest")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("before", F.sum("tokens").over(along) - F.col("tokens"))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
        .select(*levels, "part", "before")
    )
    within = Window.partitionBy(*levels).orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    last = (
        placed.join(stored(ends, "ends"), [*levels, "part"])
        .withColumn("taken", F.col("before") + F.sum("tokens").over(within) - F.col("tokens") / 2 <= F.col("rest"))
        .groupBy(*levels)
        .agg(
            F.coalesce(F.max(F.when(F.col("taken"), F.col("place"))), F.min("place") - 1).alias("last_place")
        )
    )
    return stored(leaves.join(last, levels, "left").drop("rest"), "mix")


def place_in_tree(docs: DataFrame, tree: Mapping[str, Column]) -> DataFrame:
    """Add the level columns; a null name counts as the empty name."""
    return docs.withColumns({name: F.coalesce(value.cast("string"), F.lit("")) for name, value in tree.items()})


def _copies(seed: int) -> Column:
    more = _order(seed, F.col("epochs")) <= F.coalesce("last_place", F.lit(-1))
    return (F.col("epochs") + more.cast("int")).cast("int")


def _counted(docs: DataFrame, tree: Mapping[str, Column]) -> DataFrame:
    """(doc_id, levels, tokens) of the documents that have tokens."""
    rows = place_in_tree(docs.select("*", count_words(text_or_empty()).alias("_tokens")), tree)
    return stored(rows.select("doc_id", *tree, F.col("_tokens").alias("tokens")).where("tokens > 0"), "tokens")


def mix_documents(
    docs: DataFrame,
    tree: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    share: float = 0.5,
    max_epochs: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Choose documents so that the tokens taken from each branch follow the target weights.

    ``tree`` names the levels from the root down, each with an expression over ``docs``;
    ``weights`` gives weights by path, e.g. ``{("web",): 3, ("web", "en"): 2}``, and 1 where none is
    given. The whole mix has ``share`` of all tokens (words), less what the tree cannot supply with
    ``max_epochs`` uses of each document. The last document that a leaf takes is the last one of which
    at least half lies within the leaf's budget.

    Null texts have no tokens; documents without tokens are never chosen. Rows repeated with one
    doc_id are taken or left together. An empty table gives no rows.
    Returns doc_id, the levels, tokens, and copies, how often the document is used (1 or more).
    """
    levels = list(tree)
    rows = _counted(docs, tree)
    plan = plan_mix(rows, levels, weights, share, max_epochs, seed)
    return (
        rows.join(plan, levels).withColumn("copies", _copies(seed)).where("copies > 0")
        .select("doc_id", *levels, "tokens", "copies")
    )


def choose_documents(
    docs: DataFrame,
    tree: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    share: float = 0.5,
    max_epochs: int = 1,
    seed: int = 1,
) -> DataFrame:
    """The chosen documents with all their columns, each as often as the mix uses it.

    Choices follow ``mix_documents``. A document is chosen by its leaf's plan alone, so texts are
    not exchanged when the plan is small.
    """
    levels = [f"_{name}" for name in tree]
    tree = dict(zip(levels, tree.values(), strict=True))
    plan = plan_mix(_counted(docs, tree), levels, weights, share, max_epochs, seed)
    chosen = place_in_tree(docs, tree).where(count_words(text_or_empty()) > 0).join(plan, levels)
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return chosen.withColumn("_copies", _copies(seed)).where("_copies > 0").withColumn("_copy", copies).select(*docs.columns)


def domain_of(source: Column, domains: int = 4) -> Column:
    """A source's domain. The corpus names none, so sources are dealt out by a checksum."""
    return F.concat(F.lit("domain"), (F.crc32(source.cast("binary")) % domains).cast("string"))


def document_tree() -> dict[str, Column]:
    return {"domain": domain_of(F.col("source")), "language": F.col("lang"), "origin": F.col("source")}


#: Domains in falling weight, and English three times any other language.
DOCUMENT_WEIGHTS = {(f"domain{i}",): 4.0 - i for i in range(4)} | {(f"domain{i}", "en"): 3.0 for i in range(4)}


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus mixed to target weights over domain, language and source."""
    return mix_documents(read_documents(spark, data_dir), document_tree(), DOCUMENT_WEIGHTS)
