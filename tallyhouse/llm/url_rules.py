"""Allow or block URLs using curated rules first, then association rules mined from labelled URLs."""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations, product

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import nested_literal
from tallyhouse.llm.batches import sanitize_text, with_struct_fields
from tallyhouse.llm.literals import LiteralMap, let
from tallyhouse.runtime.session import get_parallelism
from tallyhouse.runtime.workspace import stage

URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
HOST, PATH, QUERY = 1, 2, 3
# FP-growth enumerates every subset of a frequent basket. Above this size, level-wise mining finds the same rules.
MAX_SHORT_BASKET_SIZE = 10


@dataclass(frozen=True)
class SiteRule:
    """An ``allow`` or ``block`` verdict for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TokenRule:
    """A rule that blocks URLs containing all of ``tokens``.

    ``support`` is the number of matching labelled URLs that were bad, and ``confidence`` is the fraction.
    """

    tokens: tuple[str, ...]
    support: int
    confidence: float


def url_tokens(url: Column | str) -> Column:
    """Return a URL's distinct lowercase tokens, prefixed with their URL part, e.g. ``host:shop`` or ``path:cart``."""

    def tokenize_part(prefix: str, part: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, part)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", HOST),
            tokenize_part("path", PATH),
            tokenize_part("query", QUERY),
        )
    )


def mine_rules(
    labelled_df: DataFrame,
    url: str = "url",
    label: str = "bad",
    min_support: float = 0.01,
    min_count: int = 8,
    min_confidence: float = 0.8,
    max_tokens: int = 3,
) -> list[TokenRule]:
    """Mine minimal itemsets of up to ``max_tokens`` tokens that predict bad URLs, by descending confidence.

    A rule must match at least a ``min_support`` fraction of the bad URLs and at least ``min_count`` of them. Every
    token of every URL is considered. Tokens that form a rule on their own are excluded from longer rules. Tokens
    that occur in exactly the same URLs are mined as one item, which shortens the baskets without losing any rules.
    Duplicate rows are counted separately, and rows with a null label are ignored.
    """
    tokens_df = labelled_df.select(
        url_tokens(url).alias("tokens"), F.col(label).cast("boolean").alias("bad")
    )
    tokens_df = stage(tokens_df.filter(F.col("bad").isNotNull()), "url-tokens")
    n_bad = tokens_df.filter("bad").count()
    support_threshold = max(min_count, min_support * n_bad)
    if n_bad < support_threshold:
        return []

    is_frequent = F.col("support") >= support_threshold
    is_confident = F.col("confidence") >= min_confidence
    groups_df = stage(_group_cooccurring_tokens(tokens_df, is_frequent), "url-items")
    rules = [
        TokenRule((token,), *stats)
        for tokens, *stats in groups_df.filter(is_confident).collect()
        for token in tokens
    ]
    weak_groups = sorted(
        row["tokens"] for row in groups_df.filter(~is_confident).collect()
    )

    candidates = _generate_candidate_itemsets(
        tokens_df,
        [tokens[0] for tokens in weak_groups],
        support_threshold,
        min_confidence,
        max_tokens,
    )
    matches = _find_matching_itemsets(
        F.col("tokens"),
        [[weak_groups[item][0] for item in items] for items in candidates],
    )
    stats_df = _aggregate_label_stats(tokens_df, matches).filter(
        is_frequent & is_confident
    )
    accepted = {candidates[idx]: stats for idx, *stats in stats_df.collect()}
    rules += [
        TokenRule(tuple(sorted(tokens)), *stats)
        for items, stats in accepted.items()
        if not any(
            subset in accepted
            for size in range(2, len(items))
            for subset in combinations(items, size)
        )
        for tokens in product(*[weak_groups[item] for item in items])
    ]
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def classify_urls(
    pages: DataFrame,
    site_rules: Iterable[SiteRule],
    token_rules: Sequence[TokenRule],
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``, replacing existing columns with these names.

    The longest matching site rule takes precedence, and ``block`` wins ties. Otherwise the first matching token
    rule blocks the URL; if none matches, it is allowed. A URL that is null or has no ``://`` gets an empty host and
    path. The row count is preserved, and no shuffle is needed.
    """
    rule_names = nested_literal(
        [" & ".join(rule.tokens) for rule in token_rules], "array<string>"
    )
    mined_rule = F.get(
        rule_names,
        F.array_min(
            _find_matching_itemsets(
                url_tokens(url), [rule.tokens for rule in token_rules]
            )
        ),
    )
    host = F.translate(
        _extract_url_part(url, HOST), string.ascii_uppercase, string.ascii_lowercase
    )
    url_fields = F.struct(
        host.alias("host"),
        _extract_url_part(url, PATH).alias("path"),
        mined_rule.alias("mined_rule"),
    )
    classified_df = with_struct_fields(
        with_struct_fields(pages, url_fields),
        _match_site_rule(F.col("host"), F.col("path"), site_rules),
    )
    token_verdict = F.when(F.col("mined_rule").isNull(), "allow").otherwise("block")
    return classified_df.withColumn("verdict", F.coalesce("verdict", token_verdict))


def _extract_url_part(url: Column | str, part: int) -> Column:
    return F.regexp_extract(sanitize_text(url), URL_PATTERN, part)


def _aggregate_label_stats(
    df: DataFrame, items: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute each item's support (count of bad rows), confidence (fraction of bad rows) and ``extra_aggs``."""
    confidence = F.avg(F.col("bad").cast("int")).alias("confidence")
    grouped = df.withColumn("item", F.explode(items)).groupBy("item")
    return grouped.agg(F.count_if("bad").alias("support"), confidence, *extra_aggs)


def _group_cooccurring_tokens(df: DataFrame, is_frequent: Column) -> DataFrame:
    """Group frequent ``tokens`` that occur in the same URLs, fingerprinted by two sums of the URLs' 64-bit hashes."""
    hashes = {
        f"hash_{seed}": F.xxhash64(F.lit(seed), "tokens").cast("decimal(20, 0)")
        for seed in range(2)
    }
    stats_df = _aggregate_label_stats(
        df.withColumns(hashes),
        F.col("tokens"),
        *[F.sum(name).alias(name) for name in hashes],
    )
    grouped = stats_df.filter(is_frequent).groupBy("support", "confidence", *hashes)
    return grouped.agg(F.sort_array(F.collect_list("item")).alias("tokens")).select(
        "tokens", "support", "confidence"
    )


def _generate_candidate_itemsets(
    df: DataFrame,
    tokens: Sequence[str],
    support_threshold: float,
    min_confidence: float,
    max_tokens: int,
) -> list[tuple[int, ...]]:
    """Return candidate itemsets of two or more indices into ``tokens``. They include every minimal rule."""
    if min(len(tokens), max_tokens) < 2:
        return []
    token_ids = LiteralMap.of({token: idx for idx, token in enumerate(tokens)}, "int")
    basket = F.sort_array(
        F.array_compact(F.transform("tokens", lambda token: token_ids.get(token)))
    )
    baskets = stage(df.select(basket.alias("basket"), "bad"), "url-baskets")
    n_bad, max_basket_size = (
        baskets.filter("bad").agg(F.count("*"), F.max(F.size("basket"))).first()
    )
    if max_basket_size > MAX_SHORT_BASKET_SIZE:
        return _mine_itemsets_by_level(
            baskets, support_threshold, min_confidence, max_tokens
        )
    min_support = support_threshold / n_bad * (1 - 1e-9)
    fp_growth = FPGrowth(
        itemsCol="basket",
        minSupport=min_support,
        numPartitions=get_parallelism(df.sparkSession),
    )
    itemsets = fp_growth.fit(baskets.filter("bad")).freqItemsets.filter(
        F.size("items").between(2, max_tokens)
    )
    return [tuple(sorted(row["items"])) for row in itemsets.collect()]


def _mine_itemsets_by_level(
    baskets: DataFrame, support_threshold: float, min_confidence: float, max_tokens: int
) -> list[tuple[int, ...]]:
    """Mine minimal confident itemsets Apriori-style, extending only those that are frequent but not yet confident.

    Identical baskets are aggregated first, and only the resulting rules are collected to the driver.
    """
    basket_counts = baskets.groupBy("basket").agg(
        F.count_if("bad").alias("support"), F.count("*").alias("urls")
    )
    basket_counts = stage(basket_counts, "url-basket-counts").repartition(
        get_parallelism(baskets.sparkSession)
    )
    candidates_df = basket_counts.withColumn("last", F.explode("basket")).withColumn(
        "items", F.array("last")
    )
    items = F.col("items")
    is_confident = F.col("support") / F.col("urls") >= min_confidence
    itemsets, frontier_df = [], None
    for size in range(2, max_tokens + 1):
        candidates_df = candidates_df.withColumn("last", F.explode("basket")).filter(
            F.col("last") > items[size - 2]
        )
        candidates_df = candidates_df.withColumn(
            "items", F.array_append(items, F.col("last"))
        )
        counts_df = candidates_df.groupBy("items").agg(
            F.sum("support").alias("support"), F.sum("urls").alias("urls")
        )
        counts_df = counts_df.filter(F.col("support") >= support_threshold)
        if frontier_df is not None:
            for idx in range(size - 1):
                counts_df = counts_df.join(
                    frontier_df,
                    F.array_remove(items, items[idx]) == F.col("part"),
                    "semi",
                )
        counts_df = stage(counts_df, "url-combinations")
        itemsets += [
            tuple(row["items"]) for row in counts_df.filter(is_confident).collect()
        ]
        frontier_df = counts_df.filter(~is_confident).select(items.alias("part"))
        if frontier_df.isEmpty():
            break
        candidates_df = candidates_df.join(frontier_df, items == F.col("part"), "semi")
    return itemsets


def _find_matching_itemsets(
    tokens: Column, itemsets: Sequence[Sequence[str]]
) -> Column:
    """Return the indices of the itemsets that are subsets of ``tokens``, using an inverted index.

    Each itemset is indexed by its token that appears in the fewest itemsets.
    """
    token_counts = Counter(token for itemset in itemsets for token in itemset)
    postings = defaultdict(list)
    for idx, itemset in enumerate(itemsets):
        postings[min(itemset, key=token_counts.get)].append(
            {"number": idx, "tokens": itemset}
        )
    index = LiteralMap.of(postings, "array<struct<number: int, tokens: array<string>>>")

    def find_matches(row_tokens: Column) -> Column:
        candidates = F.flatten(
            F.array_compact(F.transform(row_tokens, lambda token: index.get(token)))
        )
        matches = F.filter(
            candidates,
            lambda rule: F.forall(
                rule["tokens"], lambda token: F.array_contains(row_tokens, token)
            ),
        )
        return matches["number"]

    return let(tokens, find_matches)


def _match_site_rule(host: Column, path: Column, rules: Iterable[SiteRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching site rule, looked up by domain suffix."""
    rules_by_host = defaultdict(list)
    for rule in rules:
        name = rule.host + rule.path
        rules_by_host[rule.host].append(
            {
                "length": len(name),
                "verdict": rule.verdict,
                "rule": name,
                "path": rule.path,
            }
        )
    index = LiteralMap.of(
        rules_by_host,
        "array<struct<length: int, verdict: string, rule: string, path: string>>",
    )
    depths = F.sequence(
        F.lit(1), F.lit(1 + max((name.count(".") for name in rules_by_host), default=0))
    )
    suffixes = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )
    candidates = F.flatten(
        F.array_compact(F.transform(suffixes, lambda suffix: index.get(suffix)))
    )
    return F.array_max(
        F.filter(candidates, lambda rule: path.startswith(rule["path"]))
    ).dropFields("length", "path")
