"""URL filtering by curated host and path rules and by mined token combinations.

Curated rules decide first.  For the rest, FP-growth finds combinations of URL tokens
(host suffixes, first path part, query keys) that occur mostly in unwanted pages; a page
whose URL holds such a combination is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.storage import ascii_lower, table, written

ALLOW, BLOCK = "allow", "block"
BLOCKED_ITEM = "=block"


class UrlRule(NamedTuple):
    """A curated rule: fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


CURATED = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """Host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path after the host, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule as a struct (text, verdict), or null."""
    chosen = F.lit(None).cast("struct<text:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(
            chosen
        )
    return chosen


def url_tokens(url: Column) -> Column:
    """Sorted distinct tokens of a URL: every host suffix, the first path part, query keys."""
    labels = F.split(url_host(url), r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.concat(F.lit("host:"), F.array_join(F.slice(labels, n, F.size(labels)), ".")),
    )
    first = F.regexp_extract(url_path(url), r"\A/([^/]*[^/0-9][^/]*)/", 1)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda p: F.concat(F.lit("query:"), F.split(p, "=")[0]))
    tokens = F.concat(suffixes, F.array(F.concat(F.lit("path:"), first)), keys)
    return F.array_sort(F.array_distinct(F.filter(tokens, lambda t: ~t.endswith(":"))))


def common_tokens(labelled: DataFrame, min_pages: int) -> DataFrame:
    """items of every row of ``labelled``: its tokens that occur in at least ``min_pages``
    blocked URLs, and BLOCKED_ITEM if it is blocked.

    No other token can be part of a rule, and without them mining stays affordable.
    """
    rows = written(
        labelled.select(
            F.monotonically_increasing_id().alias("id"),
            F.coalesce("blocked", F.lit(False)).alias("blocked"),
            url_tokens(F.col("url")).alias("tokens"),
        ),
        "url-tokens",
    )
    single = rows.select("id", "blocked", F.explode("tokens").alias("token"))
    common = single.where("blocked").groupBy("token").count().where(F.col("count") >= min_pages).select("token")
    kept = single.join(common, "token").groupBy("id").agg(F.collect_list("token").alias("kept"))
    none = F.array().cast("array<string>")
    mark = F.when(F.col("blocked"), F.array(F.lit(BLOCKED_ITEM))).otherwise(none)
    return rows.select("id", "blocked").join(kept, "id", "left").select(F.concat(F.coalesce("kept", none), mark).alias("items"))


def mine_block_rules(labelled: DataFrame, min_confidence: float = 0.8, min_pages: int = 20) -> DataFrame:
    """Token combinations (rule_tokens, confidence, support) that mark unwanted URLs.

    ``labelled`` has the columns url and blocked (boolean; null counts as false).  A
    combination must occur in ``min_pages`` blocked URLs, however many there are in all.  It
    is dropped when a part of it is already a rule of at least its confidence.
    """
    items = written(common_tokens(labelled, min_pages), "url-items")
    # The share is rounded up to whole URLs; half a URL less keeps rounding errors from asking for one more.
    support = min(1.0, (min_pages - 0.5) / max(1, items.count()))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(items)
    # A host token always comes with its parent domains; keep the combinations that say so,
    # so that a rule for a domain is seen to be part of the rules for its subdomains.
    parents = F.transform(
        F.filter("antecedent", lambda t: t.startswith("host:") & t.contains(".")),
        lambda t: F.concat(F.lit("host:"), F.regexp_extract(t, r"\A[^.]*\.(.*)", 1)),
    )
    rules = written(
        model.associationRules.where(
            (F.col("consequent")[0] == BLOCKED_ITEM) & (F.size(F.array_except(parents, "antecedent")) == 0)
        ).select(
            F.array_sort("antecedent").alias("rule_tokens"), "confidence", "support"
        ),
        "url-rules",
    )
    return _without_implied(rules)


def _without_implied(rules: DataFrame) -> DataFrame:
    """Drop each rule that a shorter one of at least its confidence already implies."""
    shorter = rules.select(
        F.explode("rule_tokens").alias("token"),
        F.col("rule_tokens").alias("part"),
        F.col("confidence").alias("part_confidence"),
    ).where(F.col("token") == F.col("part")[0])
    implied = (
        rules.select("rule_tokens", "confidence", F.explode("rule_tokens").alias("token"))
        .join(shorter, "token")
        .where(
            (F.size("part") < F.size("rule_tokens"))
            & (F.col("part_confidence") >= F.col("confidence"))
            & (F.size(F.array_except("part", "rule_tokens")) == 0)
        )
        .select("rule_tokens")
        .distinct()
    )
    return rules.join(implied, "rule_tokens", "left_anti")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The most confident rule for each distinct token set of ``urls`` (column tokens).

    Works through an inverted index: a rule is filed under its rarest token, so a URL is
    compared only with rules that share that token.  Token sets are made distinct first,
    so a host with very many pages counts once.
    """
    sets = urls.select("tokens").distinct()
    filed = rules.select("rule_tokens", "confidence", F.explode("rule_tokens").alias("token"))
    frequency = filed.groupBy("token").count()
    index = (
        filed.join(frequency, "token")
        .groupBy("rule_tokens", "confidence")
        .agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    )
    return (
        sets.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("rule_tokens", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max(F.struct("confidence", "rule_tokens")).alias("mined"))
    )


def filter_urls(
    pages: DataFrame, labelled: DataFrame, curated: Sequence[UrlRule] = CURATED, **mining
) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (text of the curated rule or null), verdict,
    mined_tokens and confidence of the mined rule that applied, if one did.  A null, empty
    or malformed URL has an empty host and path and is allowed; repeated rows are each
    judged; without labelled rows nothing is mined.
    """
    rules = mine_block_rules(labelled, **mining)
    judged = pages.select("page_id", "url").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        url_tokens(F.col("url")).alias("tokens"),
    )
    mined = match_rules(judged, rules)
    known = curated_rule(F.col("host"), F.col("path"), curated)
    return (
        judged.join(mined, "tokens", "left")
        .withColumn("known", known)
        .select(
            "page_id",
            "host",
            "path",
            F.col("known.text").alias("rule"),
            F.coalesce("known.verdict", F.when(F.col("mined").isNotNull(), BLOCK), F.lit(ALLOW)).alias("verdict"),
            F.when(F.col("known").isNull(), F.col("mined.rule_tokens")).alias("mined_tokens"),
            F.when(F.col("known").isNull(), F.col("mined.confidence")).alias("confidence"),
        )
    )


def labelled_urls(pages: DataFrame, labels: DataFrame, curated: Sequence[UrlRule] = CURATED) -> DataFrame:
    """URLs with a known verdict (url, blocked): that of a curated rule, else the label of
    the document whose id ends the path (unwanted: low quality or toxic)."""
    url = F.col("url")
    verdict = curated_rule(url_host(url), url_path(url), curated)["verdict"]
    document = F.expr("try_cast(regexp_extract(page_path, '/([0-9]+)(?:[.]html)?/?$', 1) as bigint)")
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")
    )
    return (
        pages.select("url", url_path(url).alias("page_path"), (verdict == BLOCK).alias("known"))
        .withColumn("doc_id", document)
        .join(marks, "doc_id", "left")
        .select("url", F.coalesce("known", "unwanted").alias("blocked"))
        .where(F.col("blocked").isNotNull())
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    pages = table(spark, folder, "pages")
    return filter_urls(pages, labelled_urls(pages, table(spark, folder, "labels")))
