"""Tests for URL rules against hand-checked cases and trust propagation against power iteration."""

import numpy as np
import pytest

from touchline.llm.link_rank import propagate_trust
from touchline.llm.queries import URL_RULES
from touchline.llm.url_filter import UrlRule, classify_pages


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return pages_df.selectExpr(
        "*", "0 AS host", "0 AS rule", "0 AS verdict", "0 AS trust"
    )


def test_longest_matching_rule_takes_precedence(spark):
    # Synthetic URLs.
    cases = {
        "https://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://plain.net?to=http://example.com/de/": ("plain.net", "", None, "allow"),
        "http://www.example.com/de/1": (
            "www.example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "http://www.example.com/de": ("www.example.com", "/de", None, "allow"),
        "http://casino.example.org/fr/": (
            "casino.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        "http://casino.example.org/en/": ("casino.example.org", "/en/", None, "block"),
        "http://É.example.net:80/a\nb": ("É.example.net:80", "/a\nb", None, "allow"),
        "file:///etc": ("", "/etc", None, "block"),
        "example.net/en/": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    classified = classify_pages(
        make_pages_df(spark, [*rows, rows[0], (None, None, "")]), URL_RULES
    ).collect()
    assert len(classified) == len(cases) + 2
    expected = dict(enumerate(cases.values())) | {None: cases[None]}
    assert {row.page_id: tuple(row[1:5]) for row in classified} == expected


def test_trust_propagates_forward_and_distrust_backward(spark):
    # Synthetic link graph: two hosts link to a blocklisted host, and a trusted host links to one of them.
    html_by_host = {
        "library.test": '<A class="x" HREF="//News.test/">' + "<p>long</p>" * 100_000,
        "news.test": "<a href='https://listed.test'>",
        "farm.test": '<a href=http://listed.test/a> <a href="http://listed.test/b"> <a href="/c">',
        "listed.test": '<a href="http://victim.test">',
        "victim.test": '<a data-href="http://listed.test">',
    }
    rows = [(0, f"http://{host}/", html) for host, html in html_by_host.items()]
    seed_rows = [("library.test", True), ("listed.test", False)]
    seeds_df = spark.createDataFrame(seed_rows, ["host", "trusted"])
    classified = classify_pages(make_pages_df(spark, rows), [], seeds_df).collect()
    assert {row.host for row in classified if row.verdict == "block"} == {
        "farm.test",
        "listed.test",
    }


def test_seed_labels_override_link_scores_and_ignore_host_case(spark):
    # Synthetic link graph: trusted hosts link to a blocked host, and one links to several.
    links = {"a": ["bad"], "b": ["bad"], "watchdog": ["x", "y", "z"]}
    links |= dict.fromkeys(["bad", "both", "poker", "ruled", "unsure"], [])
    rows = [
        (0, f"http://{host}/", "".join(f'<a href="//{target}">' for target in targets))
        for host, targets in links.items()
    ]
    seed_rows = [(host, True) for host in ("a", "b", "WatchDog", "both", "poker")]
    seed_rows += [(host, False) for host in ("BAD", "x", "y", "z", "both", None)]
    seeds_df = spark.createDataFrame(
        [*seed_rows, ("unsure", None)], ["host", "trusted"]
    )
    classified = classify_pages(
        make_pages_df(spark, rows), [UrlRule("block", "Ruled")], seeds_df
    ).collect()
    assert sorted(row.host for row in classified) == sorted(links)
    assert {row.host for row in classified if row.verdict == "block"} == {
        "bad",
        "both",
        "ruled",
    }


def test_scores_match_power_iteration(spark):
    rng = np.random.default_rng(0)
    weights = rng.choice([0, 0.25, 1], (30, 30), p=[0.92, 0.03, 0.05])
    edges = [(str(a), str(b), float(weights[a, b])) for a, b in np.argwhere(weights)]
    edges = spark.createDataFrame(edges, ["source", "target", "weight"])
    seeds_df = spark.createDataFrame(
        [("0", True), ("0", True), ("1", False)], ["host", "trusted"]
    )
    rows_by_host = {
        int(row.host): row
        for row in propagate_trust(edges, seeds_df, tolerance=1e-6).collect()
    }
    for column, seed, adjacency in (("trust", 0, weights), ("distrust", 1, weights.T)):
        scores = restart = 0.15 * np.eye(30)[seed]
        for _ in range(500):
            scores = restart + 0.85 * scores @ (
                adjacency / np.maximum(adjacency.sum(1, keepdims=True), 1)
            )
        actual = [
            rows_by_host[n][column] if n in rows_by_host else 0 for n in range(30)
        ]
        assert actual == pytest.approx(scores, abs=1e-6)


def test_link_farm_is_blocked_despite_slow_convergence(spark):
    # Synthetic link farm: eight hosts link to a blocked host, which links back to each.
    farm_hosts = [f"farm{index}.test" for index in range(8)]
    rows = [(0, f"http://{host}/", '<a href="//casino.test">') for host in farm_hosts]
    rows.append(
        (
            0,
            "http://casino.test/",
            "".join(f'<a href="//{host}">' for host in farm_hosts),
        )
    )
    classified = (
        classify_pages(make_pages_df(spark, rows), [])
        .filter("host LIKE 'farm%'")
        .collect()
    )
    assert [row.verdict for row in classified] == ["block"] * 8
    assert classified[0].distrust == pytest.approx(0.85 / 1.85 / 8, abs=1e-4)


def test_handles_empty_input(spark):
    assert classify_pages(make_pages_df(spark, []), URL_RULES).collect() == []


def test_nofollow_sponsored_and_ugc_links_do_not_propagate_scores(spark):
    # Synthetic pages: a trusted blog and a forum, both with user-generated links.
    html_by_site = {
        "blog": """<a rel="noopener" href="//friend.test">nofollow</a>
            <a href="//first.test" rel="external NoFollow"> <a rel=sponsored href=//second.test>""",
        "forum": "<a rel='ugc' href='//casino.test'>",
        **dict.fromkeys(("friend", "first", "second", "casino"), ""),
    }
    rows = [(0, f"http://{name}.test/", body) for name, body in html_by_site.items()]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(1)
    classified = classify_pages(pages_df, [UrlRule("allow", "blog.test")]).collect()
    assert {row.host for row in classified if row.trust} == {"blog.test", "friend.test"}
    assert {row.host for row in classified if row.verdict == "block"} == {"casino.test"}
