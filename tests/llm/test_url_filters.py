import random

import pytest

from stagewright.llm.queries import URL_RULES
from stagewright.llm.url_filters import build_rule_index, apply_url_rules
from tests.support import assert_rows

RULE_SCHEMA = "host string, path string, verdict string"


def test_parses_urls_and_applies_longest_matching_rule(frame):
    cases = [
        (
            "http://A.Example.ORG/es/x?q=1",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/x", "example.org", "/ES/x", "org/", "allow"),
        (
            "https://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "unlisted"),
        ("x://É.com/de/\n?u=http://b.org/", "É.com", "/de/\n", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "unlisted"),
        (
            "http://" + "a." * 50_000 + "com/fr/",
            "a." * 50_000 + "com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "unlisted"),
        ("", "", "", None, "unlisted"),
        (None, "", "", None, "unlisted"),
        (None, "", "", None, "unlisted"),
    ]
    pages_df = frame(
        "url string, host string, path long", *[(case[0], "old", 1) for case in cases]
    )
    index = build_rule_index(frame(RULE_SCHEMA, *URL_RULES))
    assert_rows(apply_url_rules(pages_df, index, default="unlisted"), *cases)
    assert_rows(apply_url_rules(pages_df.limit(0), index))


@pytest.mark.parametrize("key_bits", [64, 3], ids=["whole keys", "colliding keys"])
def test_verdicts_match_brute_force(frame, key_bits):
    rng = random.Random(5)

    def make_location():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randint(0, 3)))

    rules = {make_location(): rng.choice(["allow", "block"]) for _ in range(150)}

    def make_expected_row(host, path):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(
            matches,
            key=lambda rule: (len("".join(rule).encode()), len(rule[0])),
            default=None,
        )
        return (
            host,
            path,
            best_match and "".join(best_match),
            rules.get(best_match, "allow"),
        )

    locations = [make_location() for _ in range(500)]
    pages_df = frame(
        "url string", *[(f"http://{host}{path}",) for host, path in locations]
    )
    rules_df = frame(
        RULE_SCHEMA, *[(*rule, verdict) for rule, verdict in rules.items()]
    )
    verdicts_df = apply_url_rules(
        pages_df, build_rule_index(rules_df, shards=3, key_bits=key_bits)
    )
    assert_rows(
        verdicts_df.drop("url"),
        *[make_expected_row(*location) for location in locations],
    )


def test_handles_incomplete_conflicting_and_invalid_rules(frame):
    pages_df = frame(
        "url string", ("http://a.net",), ("http://b.net/x",), ("http://c.net/x",)
    )
    edge_case_rules = [
        ("A.net", None, "block"),
        ("b.net", "/", "allow"),
        ("b.net", "/", "block"),
    ]
    ignored_rules = [
        (None, "/", "block"),
        ("c.net", "/", None),
        ("c.ne", "t/", "block"),
    ]
    verdicts_df = apply_url_rules(
        pages_df, build_rule_index(frame(RULE_SCHEMA, *edge_case_rules, *ignored_rules))
    )
    expected = ("a.net", "block"), ("b.net/", "block"), (None, "allow")
    assert_rows(verdicts_df.select("rule", "verdict"), *expected)
    default_verdicts_df = apply_url_rules(
        pages_df, build_rule_index(frame(RULE_SCHEMA))
    )
    assert_rows(default_verdicts_df.select("verdict").distinct(), ("allow",))


def test_output_columns_overwrite_conflicting_input_columns(frame):
    schema = "url string, host int, path int, rule int, verdict int"
    pages_df = frame(schema, ("http://x.com/de/1", 1, 2, 3, 4), (None, 1, 2, 3, 4))
    verdicts_df = apply_url_rules(
        pages_df, build_rule_index(frame(RULE_SCHEMA, *URL_RULES))
    ).drop("url")
    assert_rows(
        verdicts_df, ("x.com", "/de/1", "com/de/", "block"), ("", "", None, "allow")
    )
