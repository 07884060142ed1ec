"""Search for leaked credentials with regular expressions behind a trigram index.

Each rule's pattern is turned into a condition on trigrams that every match must contain.
An inverted index of those trigrams gives the documents that can match; only they are
searched.  Rules without a mandatory trigram are searched for in every document.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.storage import let, table, written

MASK = "[secret]"
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


class SecretRule(NamedTuple):
    """A kind of secret: a pattern, and how long its group ``value`` must be to count.

    A match that is too short is dropped, but the search goes on after it.
    """

    kind: str
    pattern: str
    value: int = 0
    length: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        value=2,
        length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = ("assign", "access", "hex")


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Trigrams that lower-case text with a match must hold: in each clause, all of one alternative.

    Empty if the pattern demands none.
    """
    clauses: list[set[str]] = []

    def literals(parsed, top: bool = False) -> set[str] | None:
        """All strings that ``parsed`` stands for, or None if they are many or endless."""
        whole, run = True, {""}
        for op, arg in parsed:
            name, more = str(op), None
            if name == "LITERAL":
                more = {chr(arg).lower()}
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
                more = {chr(c).lower() for _, c in arg}
            elif name == "SUBPATTERN":
                more = literals(arg[-1], top)
            elif name == "BRANCH":
                each = [literals(b) for b in arg[1]]
                more = None if None in each else set().union(*each)
            elif name == "MAX_REPEAT" and arg[1] == 1:
                more = literals(arg[2])
                more = None if more is None else more | {""} if arg[0] == 0 else more
            if more is None or len(run) * len(more) > 64:
                whole = False
                if top:
                    clauses.append(run)
                run = {""}
            else:
                run = {a + b for a in run for b in more}
        if top and not whole:
            clauses.append(run)
        return run if whole else None

    whole = literals(re._parser.parse(pattern), top=True)
    if whole:
        clauses.append(whole)
    return [
        [{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(clause)]
        for clause in clauses
        if all(len(s) >= 3 for s in clause)
    ]


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given trigrams in the lower-case texts."""
    wanted = F.array(*[F.lit(t) for t in trigrams]).cast("array<string>")
    held = let(F.lower("text"), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """doc_id and the kinds whose trigram query the document satisfies, as an array."""
    terms = [
        (rule.kind, c, a, t, len(alternative), len(query))
        for rule in rules
        for query in [trigram_query(rule.pattern)]
        for c, clause in enumerate(query)
        for a, alternative in enumerate(clause)
        for t in sorted(alternative)
    ]
    query = docs.sparkSession.createDataFrame(
        terms, "kind string, clause int, alternative int, trigram string, terms int, clauses int"
    )
    return (
        trigram_index(docs, sorted({t[3] for t in terms}))
        .distinct()
        .join(query, "trigram")
        .groupBy("doc_id", "kind", "clause", "alternative", "terms", "clauses")
        .count()
        .where("count = terms")
        .groupBy("doc_id", "kind", "clauses")
        .agg(F.count_distinct("clause").alias("met"))
        .where("met = clauses")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Sorted spans of the rule's matches, in characters from 0."""
    # \G ties each match to the end of the last, with what lies between in group 1.
    pattern = F.lit(rf"(?s)\G(.*?)({rule.pattern})")
    parts = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(2)).alias("found"),
        F.regexp_extract_all(text, pattern, F.lit(2 + rule.value)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("end"), F.array().cast(SPANS).alias("spans"))

    def step(acc: Column, part: Column) -> Column:
        begin = acc["end"] + F.length(part["gap"])
        end = begin + F.length(part["found"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(F.length(part["value"]) >= rule.length, F.array(span)).otherwise(F.array().cast(SPANS))
        return F.struct(end.alias("end"), F.concat(acc["spans"], kept).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, step)["spans"]).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` with a column ``secrets``: spans (start, rank, kind, end) sorted by start, then rule.

    Start and end count characters, the end is exclusive.  A null or empty text has none.
    Rows that share a doc_id, null included, are candidates together but searched each by itself.
    """
    indexed = [r for r in rules if trigram_query(r.pattern)]
    found = written(candidates(docs, indexed), "secret-candidates").select(
        F.col("doc_id").alias("_found_id"), F.col("kinds").alias("_kinds")
    )
    text = F.coalesce("text", F.lit(""))
    each = []
    for rank, rule in enumerate(rules):
        spans = _spans(text, rule, rank)
        if rule in indexed:
            spans = F.when(F.array_contains("_kinds", rule.kind), spans).otherwise(F.array().cast(SPANS))
        each.append(spans)
    return (
        docs.join(found, F.col("doc_id").eqNullSafe(F.col("_found_id")), "left")
        .withColumn("secrets", F.array_sort(F.concat(*each)))
        .select(*docs.columns, "secrets")
    )


def mask_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones by a single one."""
    text = F.col("text")
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("out"))

    def step(acc: Column, span: Column) -> Column:
        apart = span["start"] >= acc["end"]
        between = text.substr(acc["end"] + 1, F.greatest(span["start"] - acc["end"], F.lit(0)))
        out = F.when(apart, F.concat(acc["out"], between, F.lit(mask))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["end"], span["end"]).alias("end"), out.alias("out"))

    def finish(acc: Column) -> Column:
        return F.concat(acc["out"], text.substr(acc["end"] + 1, F.length(text)))

    masked = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, step, finish)).otherwise(text)
    return find_secrets(docs, rules).withColumn("text", masked).select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and place of the secrets in every document."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
