"""Classify pages with URL allow and block rules, propagating blocks to a page's aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import urls
from tillhouse.llm.components import connected_components, with_root
from tillhouse.llm.steps import materialise
from tillhouse.operators.joins import lookup

RULE_SCHEMA = "host string, path string, verdict string"


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked.

    ``pages`` has ``page_id``, ``url`` and ``html``. The result has ``page_id``, ``host``, ``path``,
    ``rule``, ``verdict``, ``alias_rule`` and ``alias_group``.

    A rule matches URLs on its host and all subdomains by path prefix, and its verdict is ``allow``
    or ``block``. The longest matching rule takes precedence, and ``allow`` wins ties. Rules with a
    null field are ignored.

    URLs are aliases if canonical links, refresh tags or the crawler's ``redirects`` (``url``,
    ``target``) connect them, in any direction and through any number of hops, crawled or not. A
    page with no matching rule is blocked if a rule blocks one of its aliases and no rule allows
    any; ``alias_rule`` is the inherited rule. All other pages are allowed, including those without
    a URL or host, which have no aliases. Duplicate rows are kept and classified individually.
    """
    url = F.col("url")
    targets = F.transform(
        urls.extract_alias_urls(F.col("html")), lambda ref: urls.resolve_url(url, ref)
    )
    crawled = materialise(pages.select("page_id", url, targets.alias("targets")))
    edges = crawled.select(url, F.explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.union(
            redirects.select(url, urls.resolve_url(url, F.col("target")))
        )
    aliases = connected_components(
        materialise(
            edges.select(*(urls.address(F.col(c)).alias(c) for c in edges.columns))
        )
    )

    linked_urls = edges.select(
        F.explode(F.array("url", "target")).alias("url")
    ).distinct()
    all_urls = crawled.select("page_id", url, F.lit(True).alias("is_page"))
    all_urls = all_urls.unionByName(linked_urls, allowMissingColumns=True).withColumns(
        {"host": urls.host(url), "path": urls.path(url), "address": urls.address(url)}
    )
    all_urls = materialise(all_urls.drop("url"))
    urls_with_rules = lookup(
        all_urls, _find_best_matching_rules(all_urls, rules), ["host", "path"]
    )
    urls_with_rules = materialise(with_root(urls_with_rules, "address", aliases))

    best_rule = F.max(F.struct("own.allows", "own.length", "own.rule")).alias(
        "inherited"
    )
    group_rules = (
        urls_with_rules.filter(F.col("own").isNotNull()).groupBy("root").agg(best_rule)
    )
    is_allowed = F.coalesce("own.allows", "inherited.allows", F.lit(True))
    return lookup(urls_with_rules.filter("is_page"), group_rules, "root").select(
        "page_id",
        "host",
        "path",
        "own.rule",
        F.when(is_allowed, "allow").otherwise("block").alias("verdict"),
        F.when(F.col("own").isNull(), F.col("inherited.rule")).alias("alias_rule"),
        F.col("root").alias("alias_group"),
    )


def _find_best_matching_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority rule as ``own`` for each host and path that has a match.

    Each host suffix is joined to the path lengths of its rules. The URL's path is then truncated
    to those lengths and equi-joined to the rules. This avoids comparing a URL with every rule for
    its domain, so the blocklist can be of any size.
    """
    domain = urls.host(F.concat(F.lit("://"), "host"))
    text = F.concat(domain, "path")
    is_allow = F.col("verdict") == "allow"
    rules = rules.select("host", "path", "verdict").dropna()
    if not rules.filter(~F.col("verdict").isin("allow", "block")).isEmpty():
        raise ValueError("a rule's verdict must be allow or block")
    rule = F.struct(
        F.length(text).alias("length"), is_allow.alias("allows"), text.alias("rule")
    )
    rules = rules.select(
        domain.alias("domain"), F.col("path").alias("prefix"), rule.alias("own")
    )
    rules = materialise(
        rules.groupBy("domain", "prefix").agg(F.max("own").alias("own"))
    )
    lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_labels))
    )
    suffixes = (
        urls_df.select("host", "path")
        .distinct()
        .select("*", F.explode(depths).alias("depth"))
    )
    suffixes = suffixes.withColumn(
        "domain", F.expr("substring_index(host, '.', -depth)")
    )
    joined = lookup(suffixes, lengths, "domain", "inner").withColumn(
        "cut", F.explode("lengths")
    )
    prefixes = joined.filter("cut <= length(path)").withColumn(
        "prefix", F.left("path", "cut")
    )
    matches = lookup(prefixes, rules, ["domain", "prefix"], "inner")
    return matches.groupBy("host", "path").agg(F.max("own").alias("own"))
