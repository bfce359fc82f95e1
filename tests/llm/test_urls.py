"""Tests for the URL rule token index against a reference that checks every rule on every URL."""

import random
import re

import pyarrow as pa
import pytest

from feedgauge.llm import queries, queries_sql, urls
from tests.llm.corpus import make_corpus_df
from tests.tables import assert_matches_sql, assert_same_rows, get_sample_dir

# Synthetic URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org",
    "http://org/",
    "http://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/#top",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org/en/1",
    "http://a.b.example.org/en/1234?q#r",
    "http://example.org/en/2",
    "http://example.org:80/es/",
    "http://user@example.com/de/",
    "http://example.net/example.org/es/",
    "http://example.net/?u=http://example.com/de/",
    "?a#b://İ.É.com/fr/\n",
    "http://example.org\n/es/",
    "http://exampleXorg/es/",
    "http://" + "a." * 20_000 + "com/de/" + "x/" * 20_000,
]


def make_pages_df(spark, rows):
    return make_corpus_df(spark, rows, page_id=pa.int64(), url=pa.string())


def make_site_rules(spark, rows):
    return urls.build_site_rules(
        make_corpus_df(
            spark, rows, host=pa.string(), path=pa.string(), verdict=pa.string()
        )
    )


def reference_verdict(url: str | None, policy) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (
            len(domain + path_prefix),
            verdict == urls.BLOCK,
            domain + path_prefix,
            verdict,
        )
        for domain, path_prefix, verdict in policy
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, urls.ALLOW))[2:]


def test_sample_pages_use_site_policy_with_spam_pattern_fallback(spark):
    data_dir = get_sample_dir("sf0.1")
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert_matches_sql(verdicts_df, data_dir, queries_sql.URL_VERDICTS_SQL)
    assert (
        verdicts_df.select("rule", "spam_pattern").distinct().count()
        > len(queries.SITE_POLICY) + 1
    )


def test_edge_case_and_duplicate_urls_match_reference(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        *enumerate(EDGE_CASE_URLS[:8]),
        (None, EDGE_CASE_URLS[10]),
    ]
    verdicts_df = urls.apply_url_rules(
        make_pages_df(spark, rows),
        make_site_rules(spark, [*queries.SITE_POLICY, (None, "/", urls.BLOCK)]),
    )
    assert_same_rows(
        verdicts_df,
        [(*row, *reference_verdict(row[1], queries.SITE_POLICY)) for row in rows],
    )


@pytest.mark.parametrize("rules", [0, 150])
def test_random_rules_match_reference(spark, rules):
    rng = random.Random(rules)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "b-a", "é", "+"], k=rng.randint(1, 3)))
        return host, "".join(
            ["/", *rng.choices(["a", "B", "/", ".", "*", "\\E", "("], k=3)][
                : rng.randrange(5)
            ]
        )

    policy = [
        (*random_host_and_path(), rng.choice([urls.ALLOW, urls.BLOCK]))
        for _ in range(rules)
    ]
    rows = [(n, "http://" + "".join(random_host_and_path())) for n in range(600)]
    verdicts_df = urls.apply_url_rules(
        make_pages_df(spark, rows), make_site_rules(spark, policy)
    )
    assert_same_rows(
        verdicts_df, [(*row, *reference_verdict(row[1], policy)) for row in rows]
    )


def test_wildcard_rules_match_with_and_without_complete_token(spark):
    patterns = [
        (pattern, urls.BLOCK) for pattern in ("^casino^", "/ads/*.gif", "track", None)
    ]
    rules = urls.build_wildcard_rules(
        make_corpus_df(spark, patterns, pattern=pa.string(), verdict=pa.string())
    )
    expected = {
        "http://casino": "^casino^",
        "http://x.test/Big-CASINO/": "^casino^",
        "http://casinos.test/": None,
        "http://x.test/ads/a/b.gifv": "/ads/*.gif",
        "http://x.test/roads/b.gif": None,
        "http://soundtracks.test/": "track",
    }
    verdicts_df = urls.apply_url_rules(make_pages_df(spark, enumerate(expected)), rules)
    assert_same_rows(verdicts_df.select("url", "rule"), list(expected.items()))


def test_rule_is_indexed_by_rarest_complete_token(spark):
    url_tokens = "org org org example example en en en en es com com de de de".split()
    index_df = urls.build_rule_index(
        make_site_rules(spark, queries.SITE_POLICY),
        spark.createDataFrame(zip(url_tokens), ["token"]),
    )
    rule_names = [host + path for host, path, _ in queries.SITE_POLICY]
    assert_same_rows(
        index_df.select("rule", "token"),
        list(zip(rule_names, ["org", "es", "example", "fr", "com"])),
    )
