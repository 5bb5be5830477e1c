"""URL filtering with a curated allow/block list, falling back to association rules mined from labelled URLs."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.errors import ConfigurationError
from stopwise.functions.expressions import (
    first_matching_label,
    literal,
    named_columns,
    quoted,
    translate,
)
from stopwise.operators.joins import skew_lookup_join
from stopwise.runtime.scratch import materialize, release
from stopwise.runtime.session import create_small_dataframe, task_count

ALLOW, BLOCK = "allow", "block"
# Long URLs are split into groups of this many tokens. This only divides the mining work; it never changes the rules.
GROUP_TOKENS = 3
BASKETS_PER_TASK = 1_000_000

_URL_PARTS_PATTERN = r"r'(?s)://([^/?#]*)([^?#]*)(.*)'"


@dataclass(frozen=True)
class UrlListRule:
    """An allow or block rule for a host and its subdomains, matching all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def apply_url_list(
    pages: DataFrame, rules: Sequence[UrlListRule], id_column: str = "page_id"
) -> DataFrame:
    """Return each row's id, ``url``, ``host`` and ``path``, with the ``rule`` and ``verdict`` of the longest match.

    The host follows the first "://" and is ASCII-lowercased; the path ends at "?" or "#". Both are empty if the URL is
    null or has no "://". If no rule matches, rule and verdict are null. Ties in length go to the rule listed first.
    URLs may have any length, ids may be null or duplicated, and other columns are ignored.
    """
    conditions, verdicts = {}, {}
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        host_matches = f"endswith('.' || host, {literal('.' + rule.host)})"
        conditions[rule.name] = (
            f"{host_matches} AND startswith(path, {literal(rule.path)})"
        )
        verdicts.setdefault(rule.name, rule.verdict)
    host = f"translate({_url_part(1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return (
        pages.select(
            quoted(id_column), "url", *named_columns(host=host, path=_url_part(2))
        )
        .select("*", *named_columns(rule=first_matching_label(conditions)))
        .select("*", *named_columns(verdict=translate("rule", verdicts, "STRING")))
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.95,
    min_urls: int = 5,
    max_rule_tokens: int = 3,
) -> DataFrame:
    """Mine block rules of up to ``max_rule_tokens`` ``tokens`` from rows with ``url`` and ``verdict`` columns.

    FP-growth finds itemsets that are frequent in blocked URLs, regardless of token position, and these candidates are
    then counted over all URLs. A rule is kept if its ``support`` (the number of blocked URLs it matches) reaches both
    ``min_urls`` and the ``min_support`` fraction of all URLs, its ``confidence`` reaches ``min_confidence``, and no
    proper subset is also a rule. ``anchor`` is its rarest token, used as the join key. Tokens that occur in exactly the
    same URLs, such as those of a template, are represented in itemsets by the lexicographically smallest one.

    Rows are deduplicated by URL and verdict, and dropped if either is null. Empty input yields no rules.
    """
    if max_rule_tokens < 1:
        raise ConfigurationError("a rule needs at least one token")
    example_columns = named_columns(
        example="monotonically_increasing_id()",
        held=_url_tokens(),
        blocked=f"verdict = '{BLOCK}'",
    )
    examples = materialize(
        labelled_urls.select("url", "verdict")
        .dropna()
        .distinct()
        .select(*example_columns),
        "labelled-urls",
    )
    min_count = max(min_urls, math.ceil(min_support * examples.count()), 1)
    confidence_filter = f"support / urls >= {literal(min_confidence)}"

    postings = examples.select(
        "example", "blocked", *named_columns(token="explode(held)")
    )
    frequent_tokens = materialize(
        _find_frequent_tokens(postings, min_count, confidence_filter), "frequent-tokens"
    )
    grouped_postings = postings.join(
        frequent_tokens.filter("combines"), "token", "semi"
    ).groupBy("example", "blocked")
    pruned_urls = materialize(
        grouped_postings.agg(*named_columns(held="array_sort(collect_list(token))")),
        "reduced-urls",
    )
    baskets = materialize(
        _build_baskets(
            pruned_urls.filter("blocked AND size(held) > 1"), max_rule_tokens
        ),
        "baskets",
    )
    candidate_rules = (
        _mine_frequent_itemsets(baskets, min_count, max_rule_tokens)
        .select("tokens", *named_columns(token="explode(tokens)"))
        .join(frequent_tokens, "token")
        .groupBy("tokens")
        .agg(*named_columns(anchor="min_by(token, struct(urls, token))"))
    )
    candidate_rules = materialize(candidate_rules, "proposed-rules")
    token_set_counts = pruned_urls.groupBy("held").agg(
        *named_columns(urls="count(*)", support="count_if(blocked)")
    )
    strong_rules = (
        _match_rules(token_set_counts, candidate_rules)
        .groupBy("tokens", "anchor")
        .agg(*named_columns(urls="sum(urls)", support="sum(support)"))
        .union(
            frequent_tokens.select(
                *named_columns(tokens="array(token)", anchor="token"), "urls", "support"
            )
        )
        .filter(f"support >= {min_count} AND {confidence_filter}")
        .select(
            "tokens", "anchor", "support", *named_columns(confidence="support / urls")
        )
    )
    strong_rules = materialize(strong_rules, "strong-rules")
    release(examples, frequent_tokens, pruned_urls, baskets, candidate_rules)
    redundant_rules = _match_rules(
        strong_rules.select(*named_columns(held="tokens")), strong_rules
    ).filter("size(tokens) < size(held)")
    return materialize(
        strong_rules.join(
            redundant_rules.select(*named_columns(tokens="held")), "tokens", "anti"
        ),
        "url-rules",
    )


def apply_mined_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Fill the null verdicts left by ``apply_url_list``: block if a mined rule matches, otherwise allow.

    ``mined_rule`` and ``confidence`` identify the rule that blocked a URL, chosen by highest confidence, then highest
    support, then token order. Duplicate rows are preserved and each gets a verdict.
    """
    unmatched_urls = (
        pages.filter("verdict IS NULL")
        .select("url")
        .distinct()
        .select("url", *named_columns(held=_url_tokens()))
    )
    best_rule = "min_by(struct(array_join(tokens, ' & ') AS name, confidence), struct(-confidence, -support, tokens))"
    blocked_urls = (
        _match_rules(unmatched_urls, rules)
        .groupBy("url")
        .agg(*named_columns(best=best_rule))
    )
    verdict = f"coalesce(verdict, if(best IS NULL, '{ALLOW}', '{BLOCK}'))"
    classified = skew_lookup_join(pages, blocked_urls, "url", "left").withColumn(
        "verdict", F.expr(verdict)
    )
    return classified.select(
        *map(quoted, pages.columns),
        *named_columns(mined_rule="best.name"),
        "best.confidence",
    )


def _url_part(group_idx: int) -> str:
    return f"nvl(regexp_extract(url, {_URL_PARTS_PATTERN}, {group_idx}), '')"


def _url_tokens() -> str:
    """Build SQL that extracts a URL's distinct runs of letters or digits, each prefixed with its URL component."""
    token_arrays = (
        rf"transform(regexp_extract_all(lower({_url_part(group_idx)}), r'\p{{L}}+|[0-9]+', 0), token -> '{component}:' || token)"
        for group_idx, component in enumerate(("host", "path", "query"), 1)
    )
    return f"array_distinct(concat({', '.join(token_arrays)}))"


def _find_frequent_tokens(
    postings: DataFrame, min_count: int, confidence_filter: str
) -> DataFrame:
    """Return frequent tokens with ``urls`` and ``support`` counts; ``combines`` flags those usable in longer rules."""
    aggregates = named_columns(
        urls="count(*)",
        support="count_if(blocked)",
        holders="bit_xor(xxhash64(example))",
    )
    token_counts = (
        postings.groupBy("token").agg(*aggregates).filter(f"support >= {min_count}")
    )
    is_representative = "token = min(token) OVER (PARTITION BY urls, holders)"
    return token_counts.select(
        "token",
        "urls",
        "support",
        *named_columns(combines=f"{is_representative} AND NOT {confidence_filter}"),
    )


def _build_baskets(urls: DataFrame, max_rule_tokens: int) -> DataFrame:
    """Build small ``items`` baskets so that any ``max_rule_tokens`` of a URL's ``held`` tokens share a basket.

    FP-growth enumerates every subset of a frequent basket, which would take exponential time on an unsplit long URL.
    """
    num_groups = f"int(greatest(ceil(size(held) / {GROUP_TOKENS}), {max_rule_tokens}))"
    baskets = urls.select(
        "held", *named_columns(items="slice(held, 1, 0)", chosen="-1")
    )
    for remaining in range(max_rule_tokens, 0, -1):
        baskets = baskets.select(
            "held",
            "items",
            *named_columns(
                chosen=f"explode(sequence(chosen + 1, {num_groups} - {remaining}))"
            ),
        )
        group = f"slice(held, chosen * {GROUP_TOKENS} + 1, {GROUP_TOKENS})"
        baskets = baskets.select(
            "held", "chosen", *named_columns(items=f"concat(items, {group})")
        )
    return baskets.select("items")


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_rule_tokens: int
) -> DataFrame:
    """Return sorted ``tokens`` for itemsets of size 2 to ``max_rule_tokens`` in at least ``min_count`` baskets."""
    spark = baskets.sparkSession
    num_baskets = baskets.count()
    if num_baskets < min_count:
        return create_small_dataframe(spark, [], "tokens ARRAY<STRING>")
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / num_baskets,
        numPartitions=task_count(spark, num_baskets, BASKETS_PER_TASK),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(
        f"size(items) BETWEEN 2 AND {max_rule_tokens}"
    )
    return itemsets.select(*named_columns(tokens="array_sort(items)"))


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to the rules whose tokens are a subset of ``held``. Joining on ``anchor`` limits the rules checked."""
    probes = df.select("*", *named_columns(anchor="explode(held)"))
    return probes.join(rules, "anchor").filter("size(array_except(tokens, held)) = 0")
