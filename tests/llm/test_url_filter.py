"""Test URL rules on examples and score propagation against NumPy. All sites are synthetic."""

import random
import re

import numpy as np
import pytest

from ridemill.llm import queries, url_filter
from ridemill.llm.url_filter import PropagationSettings, UrlRule
from tests.llm.texts import to_multiset, pages, table

URL_CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "HTTP://A.Example.COM/en/X?y#z": (
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "x://É.net/fr/\n?u=http://b.com/": ("É.net", "/fr/\n", "net/fr/", "block"),
    "x://É.net/de/": ("É.net", "/de/", None, "allow"),
    "http://net/es/": ("net", "/es/", "net/es/", "block"),
    "http://big-casino.org/": ("big-casino.org", "/", None, "block"),
    "http://big-casino.com/": ("big-casino.com", "/", "com/", "allow"),
    "http://roads.org/"
    + "x" * 100_000: ("roads.org", "/" + "x" * 100_000, None, "allow"),
}


def make_links_html(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    ids = [None, 1, 1, *range(3, len(URL_CASES))]
    rows = [(id_, url, None) for id_, url in zip(ids, URL_CASES)]
    classified_df = url_filter.classify_urls(pages(spark, rows * 2), queries.URL_RULES)
    expected = [(id_, *URL_CASES[url]) for id_, url, _ in rows]
    assert to_multiset(
        classified_df.select("page_id", "host", "path", "rule", "verdict")
    ) == to_multiset(expected * 2)


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule("allow", "a.org"), UrlRule("block", "org", "/x/")]
    urls_df = table(spark, [("a.org", "/x/")], "h string, p string").select("h", "p")
    (matched_rule,) = (
        urls_df.toDF("host", "path")
        .select(url_filter.match_longest_rule(rules))
        .first()
    )
    assert tuple(matched_rule) == ("org/x/", "block")


def test_extracts_only_cross_host_links(spark):
    html = """<A class=x HREF = 'HTTP://B.org/p'> <a\nhref=//c.org?q> <a href="/local">
        <a href="http://a.org/self"> <a data-href="http://d.org"> <link href="http://e.org">
        <!-- <a href="http://f.org"> --> <script>'<a href="http://g.org">'</script>"""
    rows = [
        (1, "http://a.org/", html + make_links_html("b.org") * 20_000),
        (2, None, make_links_html("h.org")),
    ]
    links_df = url_filter.extract_host_links(pages(spark, rows))
    assert to_multiset(links_df) == to_multiset(
        [("a.org", "b.org"), ("a.org", "c.org")]
    )


def test_scores_match_power_series_of_link_matrix(spark, either_join):
    rng = random.Random(3)
    edges = [(rng.choice([0, rng.randrange(30)]), rng.randrange(30)) for _ in range(90)]
    links_df = table(
        spark,
        [(str(a), str(b)) for a, b in edges] + [("1", None)],
        "a string, b string",
    )
    seed_rows = [
        ("0", True),
        ("1", True),
        ("2", True),
        ("2", False),
        ("3", False),
        (None, True),
    ]
    seeds_df = table(spark, seed_rows, "name string, trusted boolean").select(
        "name", "trusted"
    )
    reputation_df = url_filter.compute_host_reputation(
        links_df.select("a", "b").toDF("source", "target"),
        seeds_df.toDF("host", "trusted"),
        PropagationSettings(max_steps=4),
    )

    def sum_power_series(adjacency: np.ndarray, seed_ids: list[int]) -> np.ndarray:
        transition = (
            0.85 * adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        )
        return 0.15 * sum(np.linalg.matrix_power(transition, n) for n in range(5))[
            seed_ids
        ].sum(axis=0)

    adjacency = np.zeros((30, 30))
    scores = np.zeros((2, 30))
    adjacency[tuple(zip(*edges))] = 1
    for row in reputation_df.collect():
        scores[:, int(row.host)] = row.trust, row.distrust
    assert scores == pytest.approx(
        np.array(
            [sum_power_series(adjacency, [0, 1]), sum_power_series(adjacency.T, [2, 3])]
        )
    )


def test_distrust_propagates_only_along_inbound_links(spark):
    html_by_host = {
        "library.com": make_links_html("news.org"),
        "news.org": make_links_html("farm.org"),
        "feeder.org": make_links_html("farm.org"),
        "farm.org": make_links_html("spam.org"),
        "spam.org": make_links_html("victim.org"),
        "victim.org": "",
        "island.org": "",
    }
    rows = [
        (n, f"http://{host}/", html)
        for n, (host, html) in enumerate(html_by_host.items())
    ]
    classified_rows = url_filter.classify_urls(
        pages(spark, rows), queries.URL_RULES
    ).collect()
    blocked = {row.host for row in classified_rows if row.verdict == "block"}
    assert blocked == {"spam.org", "farm.org", "feeder.org"}


def test_unrelated_seeds_do_not_stop_propagation_early(spark):
    html_by_host = {
        "feeder.org": make_links_html("farm.org"),
        "farm.org": make_links_html("spam.org"),
        "spam.org": "",
    }
    html_by_host |= {f"site{n}.com": "" for n in range(20_000)}
    rows = [
        (n, f"http://{host}/", html)
        for n, (host, html) in enumerate(html_by_host.items())
    ]
    classified_df = url_filter.classify_urls(pages(spark, rows), queries.URL_RULES)
    blocked = dict(
        classified_df.where("verdict = 'block'").select("host", "distrust").collect()
    )
    assert blocked == pytest.approx(
        {"spam.org": 0.15, "farm.org": 0.1275, "feeder.org": 0.108375}
    )


def test_distrust_propagates_while_above_block_threshold(spark):
    spam_hosts = [f"spam{n}" for n in range(10)]
    edges = [("0", host) for host in spam_hosts] + [
        (str(n + 1), str(n)) for n in range(21)
    ]
    links_df = table(spark, edges, "source string, target string")
    seeds_df = table(
        spark, [(host, False) for host in spam_hosts], "host string, trusted boolean"
    )
    actual = (
        url_filter.compute_host_reputation(links_df, seeds_df)
        .where("host = '21'")
        .collect()
    )
    assert [(row.distrust, row.blocked) for row in actual] == [
        (pytest.approx(1.5 * 0.85**22), True)
    ]


def test_propagation_converges_within_tolerance_on_cyclic_graph(spark):
    links_df = table(spark, [("a", "b"), ("b", "a")], "source string, target string")
    seeds_df = table(spark, [("a", False)], "host string, trusted boolean")
    reputation_df = url_filter.compute_host_reputation(
        links_df, seeds_df, PropagationSettings(damping=0.25)
    )
    distrust = dict(reputation_df.select("host", "distrust").collect())
    assert distrust == pytest.approx({"a": 0.8, "b": 0.2}, abs=1e-4)


@pytest.mark.parametrize("settings", [{"damping": 1}, {"tolerance": 0}])
def test_rejects_settings_that_may_not_converge(settings):
    with pytest.raises(ValueError, match="max_steps"):
        PropagationSettings(**settings)


def test_empty_pages_and_rules(spark):
    assert url_filter.classify_urls(pages(spark, []), []).collect() == []


def test_query_classifies_all_pages_without_python_udfs(spark, data_dir, capsys):
    classified_df = queries.url_verdicts(spark, data_dir)
    classified_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    pages_df = queries.table(spark, data_dir, "pages")
    assert to_multiset(classified_df.select("page_id")) == to_multiset(
        pages_df.select("page_id")
    )
