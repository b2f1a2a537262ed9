import re

from censario.llm.queries import URL_RULES, url_verdicts
from censario.llm.urls import (
    SOFT_TERMS,
    STRICT_TERMS,
    UrlRule,
    UrlVocabulary,
    classify_urls,
)
from tests.llm.corpora import pages, sample
from tests.support import assert_rows


def collect_url_verdicts(spark, urls, *options):
    pages_df = pages(spark, [(page_id, url, None) for page_id, url in enumerate(urls)])
    return classify_urls(pages_df, *options).orderBy("page_id").collect()


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/casino?x=/y": (
            "www.example.com",
            "/en/casino",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/1#top": (
            "a.b.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "ftp://É.NET/fr/a://b\nc": ("É.net", "/fr/a://b\nc", "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [
        row[1:5] for row in collect_url_verdicts(spark, expected, URL_RULES)
    ] == list(expected.values())


def test_applies_rules_table_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("censario.llm.frames.BROADCAST_BYTES", 0)
    rules_df = spark.range(20_000).selectExpr(
        "'block' AS verdict", "nullif(id, 9) || '.org' AS host", "'/' || id AS path"
    )
    urls = [
        "http://a.b.7.org/77",
        "http://7.org/8",
        "http://17.org/17",
        "http://x7.org/7",
        "http://9.org/9",
    ]
    assert [row.rule for row in collect_url_verdicts(spark, urls, rules_df)] == [
        "7.org/7",
        None,
        "17.org/17",
        None,
        None,
    ]


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule("allow", "example.org"), UrlRule("block", "example.org")]
    assert (
        collect_url_verdicts(spark, ["http://example.org/"], rules)[0].verdict
        == "block"
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://example.org/CASINO777": "block",
        "http://example.org/%63asino": "block",
        "http://freebets.example.org/": "block",
        "http://cheap.example.org/pills": "block",
        "http://example.org/" + "a/" * 100_000 + "warez": "block",
        "http://example.org/pills/pills/pills": "allow",
        "http://example.org/free-videos": "allow",
        "http://sussex.example.org/alphabets/specialist": "allow",
        "http://example.org/occasino": "allow",
    }
    assert [row.verdict for row in collect_url_verdicts(spark, expected)] == list(
        expected.values()
    )


def test_handles_duplicate_rows_empty_input_and_empty_vocabulary(spark):
    pages_df = pages(spark, [(None, "http://example.org/xxx", "")] * 2)
    assert [row.verdict for row in classify_urls(pages_df).collect()] == ["block"] * 2
    assert [
        row.verdict
        for row in classify_urls(pages_df, (), UrlVocabulary((), {})).collect()
    ] == ["allow"] * 2
    assert classify_urls(pages(spark, [])).collect() == []


def test_sample_verdicts_match_reference(spark, data_dir):
    expected = []
    for page_id, url in sample(data_dir, "pages", "page_id", "url"):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            r
            for r in URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
        words = set(re.findall("[a-z]+", url))
        soft_weights = [SOFT_TERMS[word] for word in words & SOFT_TERMS.keys()]
        verdict = (
            "block"
            if words & set(STRICT_TERMS)
            or len(soft_weights) > 1
            and sum(soft_weights) >= 1.5
            else "allow"
        )
        expected.append(
            (
                page_id,
                host,
                path,
                rule and rule.host + rule.path,
                rule.verdict if rule else verdict,
            )
        )
    assert_rows(
        url_verdicts(spark, data_dir).select(
            "page_id", "host", "path", "rule", "verdict"
        ),
        expected,
    )
    assert (None, "block") in {row[3:] for row in expected}
