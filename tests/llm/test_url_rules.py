"""Test URL rule matching against a brute-force reference implementation."""

import random
import re

from tests.llm.corpus import sort_rows, table
from tillworks.llm.url_rules import apply_url_rules

RULES_SCHEMA = "host string, path string, verdict string"


def match_url_brute_force(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_nested_rules_propagate_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, max_labels))
        )

    def random_path(max_length):
        return "/" + "".join(rng.choices("a/é\U0010ffff", k=rng.randint(0, max_length)))

    rules = [
        (random_host(3), random_path(4), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    rules += [("a", "", "block")]
    urls = [
        f"http://{random_host(4)}{random_path(6)}{rng.choice(['', '?a/', '#a'])}"
        for _ in range(3000)
    ]
    urls += [urls[0]] * 1500
    pages_df = table(spark, "url string", [(url,) for url in urls])
    result_df = apply_url_rules(pages_df, table(spark, RULES_SCHEMA, rules))
    assert sort_rows(result_df) == sort_rows(
        match_url_brute_force(url, rules) for url in urls
    )


def test_edge_case_urls_and_rules_return_expected_verdicts(spark):
    rules = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        ("net", "/a/long", "allow"),
    ]
    rules += [("org", None, "allow"), ("org", "", "block")]
    rules += [(None, "/", "allow"), ("com", "/", None)]
    long_text = "a." * 20_000
    expected = {
        "https://M.Example.NET/en/x?y#z": (
            "m.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "review"),
        "http://É.org?u=http://a.net/": ("É.org", "", "org", "block"),
        "http://a.com/": ("a.com", "/", None, "review"),
        f"://{long_text}net/{long_text}": (
            f"{long_text}net",
            f"/{long_text}",
            "net/",
            "block",
        ),
        "example.net/en/": ("", "", None, "review"),
        "": ("", "", None, "review"),
        None: ("", "", None, "review"),
    }
    pages_df = table(
        spark, "url string, key int, Host int", [(url, 1, 2) for url in expected]
    )
    result_df = apply_url_rules(
        pages_df, table(spark, RULES_SCHEMA, rules), default="review"
    )
    assert result_df.columns == ["url", "key", "host", "path", "rule", "verdict"]
    assert {row.url: row[2:] for row in result_df.collect()} == expected


def test_handles_empty_pages_or_rules(spark):
    pages_df = table(spark, "url string", [("x://a/",)])
    rules_df = table(spark, RULES_SCHEMA, [("a", "/", "block")])
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
    assert sort_rows(apply_url_rules(pages_df, rules_df.limit(0))) == [
        ("x://a/", "a", "/", None, "allow")
    ]
