"""Tests for URL rules, link extraction and propagation of block verdicts to aliases."""

import random
from urllib.parse import urldefrag, urljoin, urlsplit

from pyspark.sql import functions as F

from stockledger.frames import create_small_table
from stockledger.llm import queries, urls
from tests.llm.support import has_python_operator, read_rows
from tests.support import collect_sorted_rows


def judge(spark, page_urls, rules=queries.URL_RULES, links=()):
    pages = create_small_table(spark, enumerate(page_urls), "page_id long, url string")
    return urls.apply_url_rules(
        pages.selectExpr("*", "1 AS verdict", "2 AS address"),
        create_small_table(spark, rules, "host string, path string, action string"),
        create_small_table(spark, links, "url string, target string"),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.NET/en/a?x=/de/#y",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/a", "example.net", "/EN/a", "net/", "block"),
        ("https://example.net/EN/a", "example.net", "/EN/a", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("https://example.net", "example.net", "", None, "allow"),
        ("https://example.net:80/", "example.net:80", "/", None, "allow"),
        ("https://internet/", "internet", "/", None, "allow"),
        ("x://É.org/fr/?u=http://a.net/", "É.org", "/fr/", "org/fr/", "allow"),
        (
            "https://" + "a." * 50_000 + "net/",
            "a." * 50_000 + "net",
            "/",
            "net/",
            "block",
        ),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts_df = judge(spark, [case[0] for case in cases])
    actual = collect_sorted_rows(
        verdicts_df, "page_id", "url", "host", "path", "rule", "verdict", "address"
    )
    assert actual == [(page_id, *case, 2) for page_id, case in enumerate(cases)]


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        ("bad.test", None, "block"),
        ("ok.test", "/", "block"),
        ("OK.test", "/", "allow"),
        (None, "/", "block"),
    ]
    chain = [f"http://hop{i}.test/" for i in range(9)]
    links = [
        *zip(chain, chain[1:]),
        (chain[-1], "https://BAD.test/never-crawled#top"),
        (chain[5], chain[2]),
        ("http://ok.test/", chain[3]),
        ("http://one.test/", "http://two.test/"),
        (None, chain[0]),
    ]
    verdicts_df = judge(
        spark,
        [chain[0], "https://hop4.test/#a", "http://ok.test/", "http://two.test/", None],
        rules,
        links,
    )
    blocked_address = "bad.test/never-crawled"
    assert collect_sorted_rows(
        verdicts_df, "page_id", "rule", "verdict", "alias_group", "blocked_by"
    ) == [
        (0, None, "block", blocked_address, blocked_address),
        (1, None, "block", blocked_address, blocked_address),
        (2, "ok.test/", "allow", blocked_address, None),
        (3, None, "allow", "one.test/", None),
        (4, None, "allow", "", None),
    ]


def test_relative_url_resolution_matches_urllib(spark):
    hrefs = [
        "g",
        "./g",
        "g/",
        "/g",
        "//other.test/g",
        "?y",
        "#s",
        "g?y#s",
        ".",
        "..",
        "../g",
        "../../../../g",
    ]
    hrefs += ["/a/./b/../.hidden", "https://other.test"]
    cases = [
        (base, href)
        for base in ("http://a.test/b/c/d?q#f", "http://a.test")
        for href in hrefs
    ]
    df = create_small_table(spark, cases, "base string, href string")
    for base, href, url in df.select(
        "*", urls.resolve_url(F.col("base"), F.col("href"))
    ).collect():
        assert url == urldefrag(urljoin(base, href)).url


def test_extracts_canonical_and_redirect_links_from_html(spark):
    html_snippets = [
        """<LINK href='/one?a=1&amp;b=2' REL="alternate canonical"><link rel="icon" href="/canonical.ico">""",
        """<meta content="0; URL='../two'" http-equiv=Refresh><meta http-equiv="refresh" content="30">""",
        """<!-- <link rel=canonical href=/no> --><script>"<link rel=canonical href=/no>"</script>""",
        "<!--"
        + "x" * 500_000
        + "--><link rel=canonical href=three><link rel=canonical href=mailto:a@b.test>",
        "",
        None,
    ]
    pages = create_small_table(
        spark,
        [("http://a.test/b/c", html) for html in html_snippets],
        "url string, html string",
    )
    assert collect_sorted_rows(
        urls.extract_declared_links(pages), "target", "kind"
    ) == [
        ("http://a.test/b/three", "canonical"),
        ("http://a.test/one?a=1&b=2", "canonical"),
        ("http://a.test/two", "redirect"),
    ]


def test_infers_canonical_links_from_url_variants(spark):
    canonical_by_variant = {
        "https://WWW.a.test/b/?utm_source=x&page=2#top": "https://a.test/b?page=2",
        "http://m.a.test/b?utm_medium=y": "http://a.test/b",
        "http://a.test": "http://a.test/",
    }
    non_variants = [
        "http://a.test/",
        "http://m.test/b?page=2#top",
        "no scheme",
        "",
        None,
    ]
    pages = create_small_table(
        spark, [(url,) for url in [*canonical_by_variant, *non_variants]], "url string"
    )
    assert (
        dict(collect_sorted_rows(urls.infer_canonical_links(pages), "url", "target"))
        == canonical_by_variant
    )


def test_handles_empty_inputs(spark):
    assert collect_sorted_rows(judge(spark, [])) == []
    assert collect_sorted_rows(
        judge(spark, ["http://a.net/"], rules=[]), "rule", "verdict"
    ) == [(None, "allow")]


def test_url_query_matches_reference_and_has_no_python_operator(spark, sample_dir):
    def reference_verdict(url):
        parts = urlsplit(url)
        matching_rules = [
            (host + path, action)
            for host, path, action in queries.URL_RULES
            if f".{parts.hostname}".endswith(f".{host}") and parts.path.startswith(path)
        ]
        return (
            parts.hostname,
            parts.path,
            *max(
                matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
            ),
        )

    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert not has_python_operator(verdicts_df)
    expected = sorted(
        (page["page_id"], *reference_verdict(page["url"]))
        for page in read_rows(sample_dir, "pages")
    )
    assert (
        collect_sorted_rows(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_alias_inference_can_be_disabled(spark, tmp_path):
    tracking_url = "https://www.shop.test/a/?utm_source=mail"
    rows = [
        (1, "https://spam.net/", '<link rel="canonical" href="https://shop.test/a">'),
        (2, tracking_url, None),
    ]
    create_small_table(
        spark, rows, "page_id long, url string, html string"
    ).write.parquet(str(tmp_path / "pages.parquet"))
    for infer_aliases, expected_verdict in ((True, "block"), (False, "allow")):
        verdicts_df = queries.url_verdicts(spark, str(tmp_path), infer_aliases)
        assert collect_sorted_rows(verdicts_df, "page_id", "verdict") == [
            (1, "block"),
            (2, expected_verdict),
        ]


def test_block_propagation_matches_breadth_first_search(spark):
    rng = random.Random(1)
    page_urls = [
        f"https://{rng.choices(['bad', 'good', 'any'], [1, 2, 12])[0]}.test/{page}"
        for page in range(200)
    ]
    links = [tuple(rng.sample(page_urls, 2)) for _ in range(90)]

    def reference_verdict(url):
        aliases = [url]
        for alias in aliases:
            aliases += {
                endpoint for link in links if alias in link for endpoint in link
            } - set(aliases)
        return (
            "block"
            if "//good" not in url and any("//bad" in alias for alias in aliases)
            else "allow"
        )

    verdicts_df = judge(
        spark,
        page_urls[:150],
        [("bad.test", "/", "block"), ("good.test", "/", "allow")],
        links,
    )
    assert collect_sorted_rows(verdicts_df, "url", "verdict") == sorted(
        (url, reference_verdict(url)) for url in page_urls[:150]
    )
    assert {reference_verdict(url) for url in page_urls[:150] if "//any" in url} == {
        "allow",
        "block",
    }
