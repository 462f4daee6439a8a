import re
from itertools import product

import pytest

from tests.llm.corpora import collect_by_id, table
from topicrec.llm import queries
from topicrec.llm.url_filter import RULES, index_rules, apply_url_rules

# All URLs are synthetic.
HOSTS = [
    "example.net",
    "A.Example.NET",
    "myexample.net",
    "example.com",
    "net",
    "planet",
    "É.org",
]
HOSTS += ["example.net:80", "net.example.de", "", ".org", "example.com\n"]
PATHS = ["", "/", "/en/", "/en", "/EN/x", "/de/1?a=b", "?x=/de/", "/fr/#top"]
PATHS += ["/x.net/", "/a://org/fr/"]


def brute_force_verdict(url):
    url_without_scheme = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", url_without_scheme).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in queries.SITE_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def collect_verdicts(spark, urls, rules):
    pages_df = table(spark, page_id=range(len(urls)), url=urls)
    rows_by_id = collect_by_id(
        apply_url_rules(pages_df, spark.createDataFrame(rules, RULES))
    )
    return [rows_by_id[i] for i in range(len(urls))]


def test_site_rule_verdicts_match_brute_force(spark, no_broadcasts):
    urls = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
    urls += [
        None,
        "",
        "example.net/en/",
        "://net/",
        f"http://{'a.' * 50_000}net/{'b' * 100_000}",
    ]
    rules = [(host, path, verdict, None) for verdict, host, path in queries.SITE_RULES]
    actual = [row[1:5] for row in collect_verdicts(spark, urls, rules)]
    assert actual == list(map(brute_force_verdict, urls))


def test_host_keyword_blocklist_applies_to_sample_pages_without_site_rule(
    spark, corpus_dir
):
    urls = dict(
        queries.read_corpus_table(spark, corpus_dir, "pages").drop("html").collect()
    )
    rows = queries.url_verdicts(spark, corpus_dir).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule, verdict = brute_force_verdict(urls[row.page_id])
        keyword_match = not rule and set(re.split(r"\W", host)) & set(
            queries.UNWANTED_HOST_WORDS
        )
        assert row[1:5] == (host, path, rule, "block" if keyword_match else verdict)


def test_wildcards_token_boundaries_priorities_and_ties(spark):
    rules = [
        ("*^ads^*", None, "block", 0),
        (None, "/*/track(er)+.", "block", 0),
        ("*bet*", "", "block", 0),
        ("ok.test", "", "allow", 1),
        ("tie.test", "/", "allow", 0),
        *[("TIE.test", "/", "block", 0)] * 2,
    ]
    expected = {
        "my-ads.test/": "block",
        "downloads.test/ads/": "allow",
        "a.test/x/y/track(er)+.js": "block",
        "a.test/x/trackerer.js": "allow",
        "alphabets.test": "block",
        "ads.ok.test/": "allow",
        "tie.test/": "block",
    }
    rows = collect_verdicts(spark, [f"http://{url}" for url in expected], rules)
    assert [row.verdict for row in rows] == list(expected.values())


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [("com",)] * 3 + [("shop",)] * 2 + [("de",)], "token string"
    )
    rules_df = spark.createDataFrame([("shop.com", "/de/cart", "block", 0)], RULES)
    assert [row.token for row in index_rules(rules_df, tokens_df).collect()] == ["de"]


def test_applies_default_verdict_without_rules_and_rejects_invalid_rules(spark):
    df = table(spark, page_id=[1, 1, None], url=["http://a.test/"] * 3)
    rules_df = spark.createDataFrame([], RULES)
    assert [
        row.verdict for row in apply_url_rules(df, rules_df, "block").collect()
    ] == ["block"] * 3
    assert apply_url_rules(table(spark, page_id=[], url=[]), rules_df).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(df, spark.createDataFrame([("a.test", "/", None, 0)], RULES))
