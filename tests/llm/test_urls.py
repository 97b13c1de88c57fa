"""Test the URL automaton against Python's glob matching. The URLs are synthetic."""

import random
import re
from fnmatch import fnmatchcase
from urllib.parse import urljoin, urlsplit

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    physical_plan,
    create_df,
    read_sample_column,
    with_extra_columns,
)
from turnstile.llm.urls.canonical import canonicalize_path
from turnstile.llm.urls.filters import (
    ALLOW,
    BLOCK,
    SITE_RULES,
    Rule,
    apply_url_rules,
    url_verdicts,
)


def make_pages(spark, urls):
    return create_df(spark, "page_id long, url string", list(enumerate(urls)))


def best_matching_rule(rules, host, path):
    def matches(rule):
        host_glob, slash, path_glob = rule.pattern.partition("/")
        host_matches = (
            not host_glob
            or fnmatchcase(host, host_glob)
            or fnmatchcase(host, f"*.{host_glob}")
        )
        return host_matches and fnmatchcase(
            path,
            slash + (path_glob[:-1] if path_glob.endswith("$") else f"{path_glob}*"),
        )

    ranked = sorted(
        filter(matches, rules),
        key=lambda r: (-len(r.pattern), r.verdict == ALLOW, r.pattern),
    )
    return (ranked[0].pattern, ranked[0].verdict) if ranked else (None, ALLOW)


def outcome(rules, host, path):
    rule, verdict = best_matching_rule(rules, host, path)
    if rule:
        return rule, None, verdict
    return None, *best_matching_rule(
        rules, host.rstrip("."), re.sub("/+", "/", f"/{path}")
    )


def test_hundreds_of_globs_match_reference_across_bitset_words(spark):
    rng = random.Random(0)

    def random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    patterns = [
        f"{random_string('aab.é*?', 5)}/{random_string('aab/🙂*?', 6)}{random_string('$', 1)}"
        for _ in range(300)
    ]
    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), pattern)
        for pattern in [*patterns, "ab", "b/" + "a" * 150]
    ]
    url_parts = [
        (random_string("ab.é", 6), rng.choice(["", "/" + random_string("ab/🙂", 8)]))
        for _ in range(1500)
    ]
    url_parts += [("b", "/" + "a" * count) for count in (149, 150)]
    rows_by_id = collect_by_id(
        apply_url_rules(
            make_pages(spark, [f"x://{h}{p}" for h, p in url_parts]), rules, ()
        ),
        "page_id",
    )
    expected = [outcome(rules, *parts) for parts in url_parts]
    assert len(set(expected)) > 30
    assert [
        (r.rule, r.canonical_rule, r.verdict) for _, r in sorted(rows_by_id.items())
    ] == expected


def test_url_parsing_and_rule_precedence(spark):
    cases = {
        None: ("", "", None, None, ALLOW),
        "": ("", "", None, None, ALLOW),
        "a.net/x": ("", "", None, None, ALLOW),
        "http://a.net": ("a.net", "", None, None, BLOCK),
        "http://magnet/": ("magnet", "/", None, None, ALLOW),
        "http://Ä.NET/X\ny?q=/z#f": ("Ä.net", "/X\ny", "net/", None, BLOCK),
        "http://a.com?u=http://b.net/": ("a.com", "", None, None, ALLOW),
        "http://a.com/b.net/": ("a.com", "/b.net/", None, None, ALLOW),
        "http://m.example.net/en/a.zip": (
            "m.example.net",
            "/en/a.zip",
            "example.net/en/",
            None,
            ALLOW,
        ),
        f"http://a.org/{'b' * 20_000}.zip": (
            "a.org",
            f"/{'b' * 20_000}.zip",
            None,
            "/*.zip$",
            BLOCK,
        ),
    }
    pages_df = with_extra_columns(
        make_pages(spark, [*cases, *cases]), "rule", "host", "a.b"
    )
    rows = apply_url_rules(pages_df, SITE_RULES).collect()
    assert len(rows) == 2 * len(cases)
    assert {
        r.url: (r.host, r.path, r.rule, r.general_rule, r.verdict) for r in rows
    } == cases


def test_non_canonical_urls_cannot_bypass_block_rules(spark):
    cases = {
        "http://a.net?q": ("net/", None, BLOCK),
        "https://a.net:443/x": ("net/", None, BLOCK),
        "http://a.%4Eet./": ("net/", None, BLOCK),
        "http://a.org:x@example.com/de/": ("example.com/de/", None, BLOCK),
        "http://example.com//%64e/x": ("example.com/de/", None, BLOCK),
        "http://example.com/en/%2e%2E/de/.": ("example.com/de/", None, BLOCK),
        "http://a.org:80/a%2Ezip": (None, "/*.zip$", BLOCK),
        "http://example.net:80/en/": ("example.net/en/", None, ALLOW),
        "http://a.net@a.org/": (None, None, ALLOW),
        "http://example.com/de%2F%23%ff%": (None, None, ALLOW),
        "http://a.org/login/../news": (None, None, ALLOW),
    }
    rows = apply_url_rules(make_pages(spark, cases), SITE_RULES).collect()
    assert {r.url: (r.canonical_rule, r.general_rule, r.verdict) for r in rows} == cases
    assert {r.rule for r in rows} == {None}


@given(st.lists(st.sampled_from(["a", "b.c", ".", "..", "..."])))
def test_dot_segment_resolution_matches_urllib(segments):
    path = "/" + "/".join(segments)
    assert (
        canonicalize_path(path.encode()).decode()
        == urlsplit(urljoin("http://a.test", path)).path
    )


def test_empty_input_empty_rules_and_invalid_rule(spark):
    assert apply_url_rules(make_pages(spark, []), SITE_RULES).collect() == []
    assert (
        apply_url_rules(make_pages(spark, ["x://a/"]), (), (), default=BLOCK)
        .first()
        .verdict
        == BLOCK
    )
    with pytest.raises(ValueError, match="not a valid rule"):
        apply_url_rules(make_pages(spark, []), [Rule("maybe", "net/")])


def test_sample_corpus(spark, samples):
    result = url_verdicts(spark, str(samples / "sf0.01"))
    assert "html" not in physical_plan(result) and "Exchange" not in physical_plan(
        result
    )
    rows_by_id = collect_by_id(result, "page_id")
    for page_id, url in read_sample_column(
        samples / "sf0.01", "pages", "page_id", "url"
    ).items():
        host = urlsplit(url).netloc.lower()
        path = urlsplit(url).path
        assert rows_by_id[page_id][1:5] == (
            host,
            path,
            *best_matching_rule(SITE_RULES, host, path),
        )
