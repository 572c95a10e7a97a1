"""Judging urls by a rule list and by token combinations learned from judged urls.

Written rules decide the urls they fit. Frequent-pattern growth over urls with a known
verdict finds combinations of url tokens that almost always mean a block; these decide
the rest. The learned rules are matched through an inverted index: each is filed under
its rarest item, so a url only meets rules that share a rare item with it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.frames import sized, stored

BLOCKED = "verdict:block"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, lower-cased (A-Z); else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule is a host and the start of a path, like ``example.org/en/``; it also fits the
    host's subdomains.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """Every different part of a url: labels of the host with their place from the right, parts
    of the path, and names in the query."""
    host = F.transform(F.reverse(F.split(url_host(url), r"\.")), lambda x, i: F.when(x != "", F.concat(F.lit("host"), i, F.lit(":"), x)))
    path = F.transform(F.split(url_path(url), "/"), lambda x: F.when(x != "", F.concat(F.lit("path:"), x)))
    names = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    query = F.transform(F.transform(names, lambda x: F.split_part(x, F.lit("="), F.lit(1))), lambda x: F.when(x != "", F.concat(F.lit("query:"), x)))
    return F.array_compact(F.array_distinct(F.concat(host, path, query)))


def url_items(spark: SparkSession, urls: DataFrame, least_urls: int) -> DataFrame:
    """What is worth combining in each url.

    ``urls`` has different ``url`` and ``blocked`` (null: not judged). Tokens of fewer than
    ``least_urls`` blocked urls can be in no rule and are left out. Tokens that stand in exactly
    the same judged urls are one item, named by the first of them, so that long paths do not
    multiply the combinations. Returns ``url, blocked, items``; urls without items are missing.
    """
    tokens = urls.select("url", "blocked", F.explode(url_tokens(F.col("url"))).alias("token"))
    judged = tokens.where("blocked is not null").groupBy("token")
    same = judged.agg(F.count("url").alias("n"), F.bit_xor(F.xxhash64("url")).alias("which"), F.count_if("blocked").alias("n_blocked"))
    same = same.where(F.col("n_blocked") >= least_urls).groupBy("n", "which").agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
    items = sized(stored(spark, same.select("item", F.explode("tokens").alias("token")), "items"))
    sets = tokens.join(items, "token").groupBy("url", "blocked").agg(F.collect_set("item").alias("items"))
    return stored(spark, sets, "urls")


def mine_rules(spark: SparkSession, judged: DataFrame, least_urls: int = 20, least_confidence: float = 0.95) -> DataFrame:
    """Item combinations that mean a block.

    ``judged`` has ``items`` and ``blocked`` of different urls. Returns ``items`` and
    ``confidence``, the share of the urls with these items that are blocked. At least
    ``least_urls`` blocked urls must have them, however many urls there are.
    """
    marked = F.concat("items", F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array()))
    baskets = judged.select(marked.alias("items"))
    # Half a url less, so that rounding cannot ask for one more.
    support = min(1.0, (least_urls - 0.5) / max(baskets.count(), 1))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=least_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == BLOCKED)
    return stored(spark, rules.select(F.col("antecedent").alias("items"), "confidence"), "rules")


def inverted_index(rules: DataFrame) -> DataFrame:
    """``item`` and a rule (``needed`` items) for each rule, filed under the item that fewest rules have."""
    uses = rules.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("item").alias("uses"))
    return (
        rules.select("items", F.explode("items").alias("item"))
        .join(uses, "item")
        .groupBy("items")
        .agg(F.min(F.struct("uses", "item"))["item"].alias("item"))
        .select("item", F.col("items").alias("needed"))
    )


def blocked_by_items(urls: DataFrame, index: DataFrame) -> DataFrame:
    """The ``url`` of all ``urls`` (with ``items``) that have every item of a rule."""
    met = urls.select("url", "items", F.explode("items").alias("item")).join(index, "item")
    return met.where(F.size(F.array_except("needed", "items")) == 0).select("url").distinct()


def judge_urls(
    spark: SparkSession, pages: DataFrame, allow: list[str], block: list[str], url_col: str = "url", least_urls: int = 20
) -> DataFrame:
    """``pages`` with ``host, path, rule`` and ``verdict`` (allow or block) appended.

    The longest fitting rule of both lists decides; ``rule`` names it. Other urls are blocked
    if they have all parts of a combination learned from the urls that rules decide, of which
    ``least_urls`` or more must bear it out; else they are allowed. A null url or one without
    ``://`` has an empty host and path and is allowed. Columns of ``pages`` that have one of
    these four names are replaced.
    """
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.col(f"`{url_col}`")
    host, path = url_host(url), url_path(url)
    rule = fitting_rule(host, path, [*allow, *block])
    urls = pages.where(url.isNotNull()).select(url.alias("url"), rule.isin(block).alias("blocked")).distinct()
    urls = url_items(spark, urls, least_urls)
    index = stored(spark, inverted_index(mine_rules(spark, urls.where("blocked is not null"), least_urls)), "index")
    met = stored(spark, blocked_by_items(urls.where("blocked is null"), sized(index)), "met")
    met = sized(met.select(F.col("url").alias("__url"), F.lit(True).alias("__met")))
    rows = pages.select(
        F.struct(*(F.col(f"`{c}`") for c in names)).alias("page"),
        url.alias("__page_url"),
        host.alias("host"),
        path.alias("path"),
        rule.alias("rule"),
    ).join(met, F.col("__page_url") == F.col("__url"), "left")
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(block)).otherwise(F.col("__met"))
    return rows.select(
        *(F.col("page").getField(c).alias(c) for c in names),
        "host",
        "path",
        "rule",
        F.when(blocked, "block").otherwise("allow").alias("verdict"),
    )
