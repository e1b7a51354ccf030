"""Tests for URL rules, alias groups and the underlying connected components. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from rubric_spark.llm import urls
from rubric_spark.llm.queries import URL_RULES
from rubric_spark.llm.stars import find_star_components
from rubric_spark.llm.url_filter import (
    build_alias_edges,
    classify_urls,
    build_rule_table,
)
from tests.llm.brute_force import connected_components
from tests.llm.corpora import get_physical_plan

PAGES_SCHEMA = "page_id long, url string, html string"


def make_canonical_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def refresh(target):
    return f"<META content='0; URL={target}' HTTP-EQUIV=Refresh>"


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_longest_matching_rule_takes_precedence(spark, max_broadcast_bytes):
    expected = {
        "https://a.Example.COM/en/1?q=/x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://x.www.example.com/en/": (
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://Ä.net/es/\n://b": ("Ä.net", "/es/\n://b", "net/es/", "block"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "allow"),
        "http://all.org": ("all.org", "", "all.org", "block"),
        f"http://{'a.' * 20_000}net/fr/": (
            f"{'a.' * 20_000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    extra_rules = [
        ("tie.org", "/", "block"),
        ("tie.org", "/", "allow"),
        ("ALL.org", None, "block"),
        (None, None, None),
    ]
    rules_df = build_rule_table(spark, URL_RULES)
    rules_df = rules_df.union(rules_df).union(
        spark.createDataFrame(extra_rules, rules_df.schema)
    )
    schema = "page_id long, url string, _url string, Verdict string"
    pages_df = spark.createDataFrame(
        [(None, url, "own", "own") for url in expected] * 2, schema
    )
    classified_df = classify_urls(
        pages_df, rules_df, max_broadcast_bytes=max_broadcast_bytes
    )
    rows = classified_df.collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert [row["_url"] for row in rows] == ["own"] * 2 * len(expected)
    assert "Python" not in get_physical_plan(classified_df)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (
            "block",
            "http://source.net/es/1",
            make_canonical_html("https://mirror.org/1"),
        ),
        ("block", "http://mirror.org/1#top", None),
        ("block", "http://short.org/a/b", refresh("//mirror.org:80/1")),
        ("block", "http://short.org/a/c/d", make_canonical_html("../b")),
        ("block", "https://www.short.org/a/c/d/?utm_source=feed", ""),
        ("allow", "http://trusted.com/1", make_canonical_html("http://mirror.org/1")),
        ("block", "http://behind.org/1", refresh("http://trusted.com/1")),
        ("block", "http://door.org/", refresh("http://never-crawled.net/fr/9")),
        ("block", "http://logged.org/1", None),
        ("allow", "http://ring.org/1", make_canonical_html("/2")),
        ("allow", "http://ring.org/2", make_canonical_html("/1")),
        (
            "allow",
            "http://quoting.org/",
            f"<!-- {refresh('http://source.net/es/1')} -->" + "x" * 200_000,
        ),
        ("allow", "http://mirror.org/1?page=2", '<a href="http://source.net/es/1">'),
    ]
    redirects = [
        ("http://logged.org/1", "http://hop.org/1"),
        ("http://hop.org/1", "http://door.org"),
    ]
    redirects += [(None, "http://ring.org/1")]
    classified_df = classify_urls(
        spark.createDataFrame(
            [(i, url, html) for i, (_, url, html) in enumerate(pages)], PAGES_SCHEMA
        ),
        build_rule_table(spark, URL_RULES),
        spark.createDataFrame(redirects, "source string, target string"),
    )
    rows = sorted(classified_df.collect())
    assert [row.verdict for row in rows] == [verdict for verdict, _, _ in pages]
    assert {(row.alias_group, row.blocked_alias) for row in rows[:7]} == {
        ("behind.org/1", "source.net/es/1")
    }


def test_random_link_graph_verdicts_match_reference_across_url_variants(spark):
    rng = random.Random(2)
    verdicts = {"net/es/1": "block", "com/1": "allow", "org/1": None}
    addresses = {
        f"h{i}.{suffix}": verdicts[suffix]
        for i, suffix in enumerate(rng.choices([*verdicts], [1, 2, 8], k=150))
    }

    def make_url(address):
        host, _, path = address.partition("/")
        return rng.choice(
            ["http://{}/{}", "http://{}:80/{}", "https://{}:443/{}", "http://{}./{}"]
        ).format(host, path)

    links = {
        address: rng.choice([*addresses]) if rng.random() < 0.6 else address
        for address in [*addresses][:130]
    }
    groups = connected_components(addresses, links.items())
    blocked_groups = {
        groups[address] for address, verdict in addresses.items() if verdict == "block"
    }
    expected = [
        addresses[address]
        or ("block" if groups[address] in blocked_groups else "allow")
        for address in links
    ]
    pages = [
        (i, make_url(src), make_canonical_html(make_url(dst)))
        for i, (src, dst) in enumerate(links.items())
    ]
    unlinked_urls = (
        "http://b.net:80/es/1",
        "https://f.net:443/fr/1",
        "http://e.net./es/1",
    )
    pages += [(i, url, None) for i, url in enumerate(unlinked_urls, 1000)]
    rows = sorted(
        classify_urls(
            spark.createDataFrame(pages, PAGES_SCHEMA),
            build_rule_table(spark, URL_RULES),
        ).collect()
    )
    assert [row.verdict for row in rows[:-3]] == expected and expected != [
        addresses[src] or "allow" for src in links
    ]
    assert {(row.rule, row.verdict) for row in rows[-3:]} == {(None, "block")}


def test_no_pages_and_no_rules(spark):
    assert (
        classify_urls(
            spark.createDataFrame([], PAGES_SCHEMA), build_rule_table(spark, {})
        ).collect()
        == []
    )


def test_resolves_hrefs_with_browser_semantics(spark):
    expected = {
        "g": "a.org/b/c/g",
        "./g/": "a.org/b/c/g/",
        "../../../g?x=../y": "a.org/g?x=../y",
        "/g?x=1&amp;y=2": "a.org/g?x=1&y=2",
        "?y": "a.org/b/c/d?y",
        "HTTPS://user@B.org.:443": "b.org/",
        "#part": None,
        "mailto:someone": None,
    }
    pages_df = spark.createDataFrame(
        [(0, "http://a.org/b/c/d?q", make_canonical_html(href)) for href in expected],
        PAGES_SCHEMA,
    )
    assert [
        row.b for row in build_alias_edges(pages_df, conventions=False).collect()
    ] == list(expected.values())


def test_canonicalize_address(spark):
    expected = {
        "www.a.org/x/index.html?utm_source=f&page=2&ref=x": "a.org/x?page=2",
        "m.org/": "m.org/",
        "a.org/index.php": "a.org/",
        "a.org/x?href=y/": "a.org/x?href=y/",
    }
    addresses_df = spark.createDataFrame(
        [(address,) for address in expected], "address string"
    )
    assert (
        dict(
            addresses_df.select(
                "address", urls.canonicalize_address(F.col("address"))
            ).collect()
        )
        == expected
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [
        (2000, leaf) for leaf in range(1000, 1700)
    ]
    edges += [tuple(rng.sample(range(100, 250), 2)) for _ in range(90)]
    result_df = find_star_components(
        spark.createDataFrame([*edges, *edges[:9], (7, 7), (None, 3)], "a long, b long")
    )
    assert sorted(result_df.collect()) == sorted(
        connected_components({node for edge in edges for node in edge}, edges).items()
    )
