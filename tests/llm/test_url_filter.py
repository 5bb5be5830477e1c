"""Tests for URL filtering: the allow/block list against a Python reference, and mined rules against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, product

from stopwise.llm import queries
from stopwise.llm.url_filter import apply_url_list, apply_mined_rules, mine_rules
from stopwise.runtime.session import create_small_dataframe
from tests.compare import rows
from tests.llm import corpus

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def match_url_rule(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (corpus.ascii_lower(match[1]), match[2]) if match else ("", "")
    entries = ((rule, *rule.split("/", 1)) for rule in URL_RULES)
    matching_rules = [
        rule
        for rule, domain, prefix in entries
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{prefix}")
    ]
    return host, path, max(matching_rules, key=len, default=None)


def build_pages_df(spark, urls):
    return create_small_dataframe(spark, enumerate(urls), "page_id BIGINT, url STRING")


def generate_labelled_urls(seed, count):
    """Yield synthetic (url, verdict) pairs, blocking casino hosts and paths with both "free" and "download"."""
    rng = random.Random(seed)
    for _ in range(count):
        host = rng.choice(["casino", "news", "shop", "wiki"])
        path = rng.sample(["free", "download", "a", "b", "c"], 2)
        is_blocked = host == "casino" or set(path) == {"free", "download"}
        yield f"http://{host}.test/{'/'.join(path)}/{rng.getrandbits(40)}", (
            "block" if is_blocked else "allow"
        )


def test_query_applies_url_list_then_falls_back_to_mined_rules(spark, export):
    actual = queries.url_filter(spark, export).toArrow()
    urls = rows(queries.read_table(spark, export, "pages"), "page_id", "url")
    assert rows(actual, "page_id", "host", "path", "rule") == [
        (page_id, *match_url_rule(url)) for page_id, url in urls
    ]
    verdicts = set(rows(actual, "rule", "verdict", "mined_rule"))
    assert all(
        verdict == URL_RULES.get(rule, "block" if mined else "allow")
        for rule, verdict, mined in verdicts
    )
    assert {verdict for rule, verdict, _ in verdicts if rule is None} == {
        "allow",
        "block",
    }


def test_handles_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "http://example.org",
        "x://A.Example.ORG/en/12?q#f",
        "x://notexample.org/es/",
    ]
    urls += [
        "x://com/de/",
        "x://com:80/de/",
        "x://É.com?u=y://org/",
        "x://a\n.org/\nb",
        "x://org/" + "a/" * 50_000,
    ] * 2
    input_df = apply_url_list(
        corpus.with_clashing_columns(build_pages_df(spark, urls)).selectExpr(
            "*", "1 AS host"
        ),
        queries.URL_LIST,
    )
    actual = apply_mined_rules(input_df, mine_rules(input_df))
    expected = [
        (page_id, *match_url_rule(url), URL_RULES.get(match_url_rule(url)[2], "allow"))
        for page_id, url in enumerate(urls)
    ]
    assert rows(actual, "page_id", "host", "path", "rule", "verdict") == expected


def test_mines_minimal_high_confidence_rules_that_generalize(spark, without_broadcasts):
    train = list(generate_labelled_urls(1, 600))
    held_out = list(generate_labelled_urls(2, 200))
    rules = mine_rules(
        create_small_dataframe(
            spark, [*train, *train[:50], (None, "block")], "url STRING, verdict STRING"
        )
    )

    total_counts, block_counts = Counter(), Counter()
    for url, verdict in train:
        host, path, _ = match_url_rule(url)
        tokens = sorted(
            [f"host:{part}" for part in host.split(".")]
            + [f"path:{part}" for part in path[1:].split("/")]
        )
        itemsets = [
            itemset
            for size in range(1, len(tokens) + 1)
            for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        block_counts.update(itemsets * (verdict == "block"))
    strong_rules = [
        tokens
        for tokens, count in block_counts.items()
        if count >= 5 and count >= 0.95 * total_counts[tokens]
    ]
    minimal_rules = [
        tokens
        for tokens in strong_rules
        if not any(set(other) < set(tokens) for other in strong_rules)
    ]
    assert rows(rules, "tokens", "support") == sorted(
        (list(tokens), block_counts[tokens]) for tokens in minimal_rules
    )
    assert rows(
        apply_mined_rules(
            apply_url_list(build_pages_df(spark, dict(held_out)), []), rules
        ),
        "url",
        "verdict",
    ) == sorted(held_out)


def test_mining_avoids_combinatorial_explosion_on_long_shared_path(spark):
    template = "/".join(map(str, range(60)))
    urls = [
        (f"x://spam.test/{template}/{1000 + page}", "block") for page in range(8)
    ] + [("x://fine.test/", "allow")]
    assert (["host:spam"],) in rows(
        mine_rules(create_small_dataframe(spark, urls, "url STRING, verdict STRING")),
        "tokens",
    )


def test_mining_combines_distant_tokens_in_long_urls(spark):
    rng, urls = random.Random(3), []
    template = "/".join(map(str, range(1000, 1500)))
    for host, offer, action in (
        list(product(["casino", "news"], ["free", "paid"], ["download", "view"])) * 40
    ):
        filler = "/".join(map(str, rng.sample(range(20), 12)))
        is_blocked = (host, offer, action) == ("casino", "free", "download")
        urls.append(
            (
                f"x://{host}.test/{filler}/{offer}/{template}?{action}",
                "block" if is_blocked else "allow",
            )
        )
    rules = mine_rules(
        create_small_dataframe(spark, urls, "url STRING, verdict STRING")
    )
    assert rows(rules, "tokens", "support", "confidence") == [
        (["host:casino", "path:free", "query:download"], 40, 1.0)
    ]


def test_empty_table_produces_no_verdicts(spark):
    input_df = apply_url_list(build_pages_df(spark, []), queries.URL_LIST)
    assert apply_mined_rules(input_df, mine_rules(input_df)).isEmpty()
