import itertools

from reeltally.llm.url_filter import (
    find_candidate_rules,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.support import documents
from tests.support import assert_rows, get_final_plan, table

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "rule string, verdict string"
SITE_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("a+b.org/(x)*", "block"),
    ("Any.com", "block"),
]

# Maps each URL to its expected (host, path, rule, verdict, pattern).
CASES = {
    "http://M.Example.NET/en/1?x#y": (
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
        None,
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block", None),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block", None),
    "http://net/": ("net", "/", "net/", "block", None),
    "http://example.net?/en/": ("example.net", "", None, "allow", None),
    "http://planet/a.net/": ("planet", "/a.net/", None, "allow", None),
    "http://a+b.org/(x)*y\n": ("a+b.org", "/(x)*y\n", "a+b.org/(x)*", "block", None),
    "http://aab.org/xx": ("aab.org", "/xx", None, "allow", None),
    "x://É.any.com#://": ("É.any.com", "", "Any.com", "block", None),
    "http://casino.example.net/en/": (
        "casino.example.net",
        "/en/",
        "example.net/en/",
        "allow",
        None,
    ),
    "http://x.org/Casino": ("x.org", "/Casino", None, "block", "^casino^"),
    "http://x.org/casinos": ("x.org", "/casinos", None, "allow", None),
    "http://x.org/mybanner9.gifs": (
        "x.org",
        "/mybanner9.gifs",
        None,
        "block",
        "banner*.gif",
    ),
    "example.net/en/": ("", "", None, "allow", None),
    "": ("", "", None, "allow", None),
    None: ("", "", None, "allow", None),
    "http://x.net/"
    + "a/" * 50_000: ("x.net", "/" + "a/" * 50_000, "net/", "block", None),
}


def test_classify_urls_returns_expected_verdicts(spark):
    patterns = [
        ("^casino^", "block"),
        ("banner*.gif", "block"),
        (None, "block"),
        ("x", None),
    ]
    rules = compile_site_rules(table(spark, RULES_SCHEMA, SITE_RULES)).union(
        compile_pattern_rules(table(spark, RULES_SCHEMA, patterns))
    )
    rows = [*enumerate(CASES), (None, "http://net/"), (3, "http://net/")]
    verdicts = classify_urls(documents(spark, rows, PAGES_SCHEMA), rules)
    assert_rows(verdicts, [(page_id, *CASES[url]) for page_id, url in rows])
    assert "Python" not in get_final_plan(verdicts)


def test_matches_brute_force_with_many_rules(spark, as_if_large):
    hosts = [
        ".".join(parts)
        for n in (1, 2, 3)
        for parts in itertools.product(["a", "ab"], repeat=n)
    ]
    host_paths = list(itertools.product(hosts, ["/", "/a", "/a/", "/ab/a"]))
    rules = [
        (host, path, ("allow", "block")[i % 2])
        for i, (host, path) in enumerate(host_paths[2::3])
    ]
    rules.append((*rules[0][:2], "block"))

    def find_longest_match(host, path):
        matches = [
            (len(h + p), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches, default=(0, "allow", None))[:0:-1]

    rows = list(enumerate(host_paths + host_paths[-1:] * 30))
    pages = documents(
        spark, [(i, f"http://{host}{path}") for i, (host, path) in rows], PAGES_SCHEMA
    )
    compiled_rules = compile_site_rules(
        table(spark, RULES_SCHEMA, [(h + p, verdict) for h, p, verdict in rules])
    )
    verdicts = classify_urls(pages, compiled_rules).select("page_id", "rule", "verdict")
    assert_rows(
        verdicts, [(i, *find_longest_match(*host_path)) for i, host_path in rows]
    )


def test_candidate_rules_are_joined_on_rarest_token(spark):
    addresses = table(
        spark,
        "address string",
        [("rare.com/",), *((f"s{i}.example.com/",) for i in range(9))],
    )
    rules = compile_site_rules(
        table(spark, RULES_SCHEMA, [("rare.example.com/", "block")])
    )
    assert_rows(
        find_candidate_rules(addresses, rules).select("address", "token"),
        [("rare.com/", "rare")],
    )
