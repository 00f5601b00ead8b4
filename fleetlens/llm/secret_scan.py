"""Secret scanning with an incremental ledger of content-addressed blobs.

Every version of a text is addressed by its SHA-256, so equal versions are one blob. The ledger
holds, for each blob and rule version already scanned, the spans found (also when there were
none). A scan looks only at pairs that the ledger lacks; findings are then joined back to all
the paths (documents) whose content is that blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_documents, stored, text_or_empty

LEDGER_SCHEMA = "blob string, rule string, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: all leftmost, non-overlapping matches whose ``group`` is long enough."""

    kind: str
    version: int
    pattern: str
    group: int
    min_length: int
    #: A cheaper pattern that every text with a finding matches.
    hint: str

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign", 1,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1, 12,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 18, r"AKIA[A-Z0-9]{14}"),
    Rule("hex", 1, r"[0-9a-f]+", 0, 16, r"[0-9a-f]{16}"),
)


def rule_spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive, in code points) of a rule's findings in a text.

    The text between matches, from ``split``, and the matches themselves alternate, so their
    running lengths are the positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["hit"])
        found = F.array(F.struct(start.alias("start"), end.alias("end")))
        wanted = F.char_length(part["value"]) >= rule.min_length
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(wanted, F.concat(state["spans"], found)).otherwise(state["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    spans = F.aggregate(parts, start, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.hint), spans).otherwise(none)


def address_versions(docs: DataFrame) -> DataFrame:
    """Each document's path (doc_id) and the address of its content; a null text is empty."""
    return docs.select("doc_id", F.sha2(text_or_empty(), 256).alias("blob"))


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows: every (blob, rule version) pair of ``docs`` that ``ledger`` lacks, scanned.

    Each distinct text is scanned once, however many documents hold it.
    """
    blobs = (
        docs.select(F.sha2(text_or_empty(), 256).alias("blob"), text_or_empty().alias("text"))
        .groupBy("blob")
        .agg(F.first("text").alias("text"))
    )
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn(
            "seen", F.coalesce("seen", F.array().cast("array<string>"))
        )
        blobs = blobs.where(~F.forall(F.array(*[F.lit(r.key) for r in rules]), lambda k: F.array_contains("seen", k)))
    scanned = F.array(
        *[
            F.when(
                ~F.array_contains("seen", r.key),
                F.struct(F.lit(r.key).alias("rule"), rule_spans(F.col("text"), r).alias("spans")),
            )
            for r in rules
        ]
    )
    return blobs.select("blob", F.explode(F.array_compact(scanned)).alias("found")).select("blob", "found.*")


def findings_by_path(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All findings of the given rule versions, joined back to every document with that content.

    Returns per row of ``docs``: doc_id, blob, and found, an array of (start, rank, kind, end) in
    order of start, then of the rules as listed. Texts without findings have an empty array.
    """
    current = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    spans = (
        ledger.where(F.size("spans") > 0)
        .withColumn("rank", current[F.col("rule")])
        .where("rank is not null")
        .select("blob", "rank", F.explode("spans").alias("span"))
        .groupBy("blob")
        .agg(
            F.array_sort(
                F.collect_set(
                    F.struct(
                        F.col("span.start").alias("start"),
                        F.col("rank"),
                        F.element_at(kinds, F.col("rank") + 1).alias("kind"),
                        F.col("span.end").alias("end"),
                    )
                )
            ).alias("found")
        )
    )
    spans = stored(spans, "findings")  # a plain join side: a blob held by very many documents can be split
    nothing = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return address_versions(docs).join(spans, "blob", "left").select(
        "doc_id", "blob", F.coalesce("found", nothing).alias("found")
    )


def scan_documents(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings per document, scanning only what ``ledger`` lacks.

    Null texts are empty and hold nothing; repeated rows each get their row; columns other than
    doc_id and text are ignored; an empty table gives no rows. Spans count code points, the end
    is exclusive.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of ``spans``) and spans, the findings
    as ``kind:start:end`` joined by commas.
    """
    fresh = stored(scan_unseen(docs, ledger, rules), "ledger")
    known = fresh if ledger is None else fresh.unionByName(ledger.select("blob", "rule", "spans"))
    found = findings_by_path(docs, known, rules)
    label = F.concat_ws(
        ",", F.transform("found", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
    )
    count = {
        f"n_{r.kind}": F.expr(f"size(filter(found, x -> x.kind = '{r.kind}'))").cast("long") for r in rules
    }
    return (
        found.withColumns(count | {"spans": label})
        .withColumn("base_sha256", F.sha2("spans", 256))
        .select("doc_id", *count, "base_sha256", "spans")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document of the corpus, scanned from an empty ledger."""
    return scan_documents(read_documents(spark, data_dir))
