"""URL filtering with allow and block rules, propagating blocks to every alias of a blocked page.

Redirects and canonical links define edges between equivalent addresses. The connected components of that graph are
the alias groups. Blocking one member blocks the whole group, except for members that a rule explicitly allows. The
implementation uses only DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.config import require_choice
from rubric_spark.llm import urls
from rubric_spark.llm.stars import find_star_components
from rubric_spark.operators.columns import (
    column_or_null,
    named,
    require_columns,
    create_literal_df,
    make_unique_column_name,
)
from rubric_spark.operators.joins import salted_join

ALLOW, BLOCK = VERDICTS = ("allow", "block")
# Rule tables above this size use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = 8 << 20
_RULE_OVERHEAD_BYTES = 64


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A few rules, given like ``{"example.com/en/": "block"}``, as a table of ``host``, ``path`` and ``verdict``."""
    rules = []
    for rule, verdict in verdicts.items():
        require_choice("verdict", verdict, VERDICTS)
        host, slash, path = rule.partition("/")
        rules.append({"host": host, "path": slash + path, "verdict": verdict})
    return create_literal_df(spark, "host string, path string, verdict string", rules)


def build_alias_edges(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    conventions: bool = True,
) -> DataFrame:
    """Return edges ``(a, b)`` between equivalent addresses, based on canonical links and meta refresh redirects.

    With ``conventions``, also link each address to the result of :func:`~rubric_spark.llm.urls.canonicalize_address`.
    """
    require_columns(pages, url_col)
    references = urls.extract_canonical_and_refresh_targets(
        column_or_null(pages, html_col).cast("string")
    )
    links = pages.select(
        named(url_col).cast("string").alias("url"), references.alias("references")
    )
    links = links.withColumn("a", urls.address_of(F.col("url")))
    targets = F.transform(
        F.coalesce("references", F.array()),
        lambda reference: urls.resolve_reference(reference, F.col("url")),
    )
    canonical_aliases = [urls.canonicalize_address(F.col("a"))] if conventions else []
    aliases = F.concat(
        F.transform(targets, urls.address_of), F.array(*canonical_aliases)
    )
    return links.select("a", F.explode_outer(aliases).alias("b"))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    conventions: bool = True,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``alias_group``, its ``blocked_alias`` and the ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest match wins, and ties resolve to allow. A URL with no matching rule falls
    back to its normalized address, which omits the default port, trailing dot and user name. If no rule matches that
    either, the URL is blocked if any address in its alias group is blocked (whether a page or only a link target), and
    allowed otherwise. ``redirects`` is an optional crawler log of ``source`` and ``target`` URLs, added to the edges
    from :func:`build_alias_edges`. ``id_col`` is used only to salt the join against skew from frequent URLs, and its
    values may be null.

    A URL that is null or lacks ``://`` gets an empty host and path and no alias group, and is allowed. Null or missing
    HTML contributes no links. A rule with a null path matches all paths; rules without a host or a valid verdict are
    ignored. Long pages are not truncated, duplicate rows get identical results, empty input yields empty output, and
    existing columns with the same names as the output columns are overwritten.
    """
    require_columns(pages, id_col)
    edges = build_alias_edges(pages, url_col, html_col, conventions)
    if redirects is not None:
        require_columns(redirects, "source", "target")
        edges = edges.union(
            redirects.select(
                *(urls.address_of(F.col(name)) for name in ("source", "target"))
            )
        )
    components = find_star_components(edges)

    url = named(url_col).cast("string")
    join_key = make_unique_column_name("url", pages)
    result_col = make_unique_column_name("found", pages)
    keyed_pages = pages.withColumn(join_key, F.coalesce(url, F.lit("")))
    rule_matches = _add_best_matching_rule(
        keyed_pages.select(F.col(join_key).alias("url")).distinct(),
        rules,
        max_broadcast_bytes,
    )
    rule_matches = runtime.materialize(
        rule_matches.withColumn("node", urls.address_of(F.col("url"))), "ruled-urls"
    )
    addresses = _classify_addresses(
        rule_matches.select("node").dropna().distinct(),
        components,
        rules,
        max_broadcast_bytes,
    )
    output_cols = ("host", "path", "rule", "alias_group", "blocked_alias", "verdict")
    verdicts = (
        salted_join(rule_matches, addresses, ["node"], "url", "left")
        .withColumn("verdict", F.coalesce("verdict", "address_verdict", F.lit(ALLOW)))
        .select(F.col("url").alias(join_key), F.struct(*output_cols).alias(result_col))
    )
    classified = salted_join(keyed_pages, verdicts, [join_key], id_col)
    return classified.withColumns(
        {name: F.col(result_col)[name] for name in output_cols}
    ).drop(join_key, result_col)


def _classify_addresses(
    addresses: DataFrame,
    components: DataFrame,
    rules: DataFrame,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Return each page or link target ``node`` with the ``address_verdict`` from its own rule, or else its group."""
    nodes = addresses.join(components, "node", "full").select(
        "node",
        F.coalesce("component", "node").alias("alias_group"),
        F.concat(F.lit("http://"), "node").alias("url"),
    )
    rule_matches = _add_best_matching_rule(nodes, rules, max_broadcast_bytes).select(
        "node", "alias_group", "verdict"
    )
    rule_matches = runtime.materialize(rule_matches, "ruled-addresses")
    blocked_groups = (
        rule_matches.filter(F.col("verdict") == BLOCK)
        .groupBy("alias_group")
        .agg(F.min("node").alias("blocked_alias"))
    )
    inherited_verdict = F.when(F.col("blocked_alias").isNotNull(), BLOCK)
    joined = salted_join(rule_matches, blocked_groups, ["alias_group"], "node", "left")
    return joined.withColumn(
        "address_verdict", F.coalesce("verdict", inherited_verdict)
    ).drop("verdict")


def _add_best_matching_rule(
    df: DataFrame, rules: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Add ``host`` and ``path``, plus the best matching ``rule`` and its ``verdict`` if any. URLs must be distinct."""
    require_columns(rules, "host", "path", "verdict")
    rules = rules.filter(
        F.col("verdict").isin(*VERDICTS) & (F.col("host") != "")
    ).select(
        urls.extract_host(F.concat(F.lit("://"), "host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    rule = F.concat("domain", "prefix")
    size_bytes, max_depth = rules.agg(
        F.sum(F.octet_length(rule) + _RULE_OVERHEAD_BYTES),
        F.max(_count_host_labels(F.col("domain"))),
    ).first()

    df = df.withColumns(
        {
            "host": urls.extract_host(F.col("url")),
            "path": urls.extract_path(F.col("url")),
        }
    )
    depths = F.sequence(
        F.lit(1), F.least(_count_host_labels(F.col("host")), F.lit(max_depth or 1))
    )
    domain = F.expr("substring_index(host, '.', -depth)")
    candidates = df.withColumn("depth", F.explode(depths)).withColumn("domain", domain)
    if (size_bytes or 0) <= max_broadcast_bytes:
        candidates = candidates.join(F.broadcast(rules), "domain", "left")
    else:
        candidates = salted_join(candidates, rules, ["domain"], "url", "left")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_match = F.max(F.when(F.col("path").startswith(F.col("prefix")), priority))
    return candidates.groupBy(*df.columns).agg(
        best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )


def _count_host_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))
