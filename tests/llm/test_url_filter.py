import random

import pytest

from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.url_filter import apply_url_rules
from tallyhouse.sources.tables import literal_table
from tests.llm.corpora import documents
from tests.support import assert_rows

PAGES_SCHEMA = "page_id bigint, url string"
LONG_PATH = "/en/" + "a/" * 200_000

# All URLs are synthetic test data.
CASES = [
    ("https://a.com/x?y=/en/", "a.com", "/x", "com/", "allow"),
    (
        "https://Blog.EXAMPLE.com/en/1#top",
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("http://a.net?to=http://b.net/es/", "a.net", "", None, "allow"),
    ("://É.NET/fr/\n", "É.net", "/fr/\n", "net/fr/", "block"),
    (
        f"http://example.com{LONG_PATH}",
        "example.com",
        LONG_PATH,
        "example.com/en/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def rule_table(spark, rules):
    return literal_table(spark, rules, "verdict string, host string, path string")


def test_parses_urls_and_applies_expected_rules(spark):
    cases = [*enumerate(CASES), (1, CASES[1]), (None, CASES[2])]
    pages_df = documents(
        spark, [(page_id, case[0]) for page_id, case in cases], PAGES_SCHEMA
    )
    assert_rows(
        apply_url_rules(pages_df, rule_table(spark, URL_RULES)),
        [(page_id, *case[1:]) for page_id, case in cases],
    )


@pytest.mark.parametrize(
    "trie_bytes", [2**20, 30_000], ids=["one trie", "several tries"]
)
def test_random_rules_match_brute_force(spark, trie_bytes):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "".join(
            f"/{rng.choice(['', 'x', 'xy', 'y'])}" for _ in range(rng.randrange(4))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(60)
    ]
    rules += [
        ("allow", "b", "/x"),
        ("block", "b", "/x"),
        ("block", "b", "/x"),
        ("allow", "", "/y/"),
    ]
    urls = [generate_host_and_path() for _ in range(600)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (len(rule_host), len(rule_path), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if (not rule_host or f".{host}".endswith(f".{rule_host}"))
            and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages_df = documents(
        spark,
        [(i, f"http://{host}{path}") for i, (host, path) in enumerate(urls)],
        PAGES_SCHEMA,
    )
    assert_rows(
        apply_url_rules(
            pages_df, rule_table(spark, rules), "block", trie_bytes=trie_bytes
        ),
        expected,
    )


def test_empty_inputs_and_null_rule_fields(spark):
    pages_df = documents(spark, [(1, "http://a.org/")], PAGES_SCHEMA)
    assert (
        apply_url_rules(
            documents(spark, [], PAGES_SCHEMA), rule_table(spark, URL_RULES)
        ).count()
        == 0
    )
    assert_rows(
        apply_url_rules(pages_df, rule_table(spark, [])),
        [(1, "a.org", "/", None, "allow")],
    )
    assert_rows(
        apply_url_rules(pages_df, rule_table(spark, [("block", None, None)])),
        [(1, "a.org", "/", "", "block")],
    )
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages_df, rule_table(spark, [(None, "org", "/")]))
