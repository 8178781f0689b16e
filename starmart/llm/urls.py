"""URL filtering: curated host and path rules first, then association rules mined from labels.

Both rule types use an inverted index, so a URL is only compared with rules that share a host suffix
or a token with it. Classification is a single map-only pass using built-in Spark functions.
"""

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.cluster import nested_literal, scratch, stored

ALLOW, BLOCK = "allow", "block"

# Words that mark a host as gambling, adult, pharmacy spam or advertising.
SEED_WORDS = (
    "casino",
    "poker",
    "bets",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
)


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


class TokenRule(NamedTuple):
    """An association rule that blocks URLs containing all ``tokens``.

    ``support`` is the number of matching labelled URLs and ``confidence`` is the fraction blocked.
    """

    tokens: tuple[str, ...]
    confidence: float
    support: int


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from after the first ``://`` to ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def url_tokens(host: Column, path: Column) -> Column:
    """Return the distinct alphabetic host and path tokens, as ``host:word`` and ``path:word``."""

    def tokenize(part: Column, prefix: str) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    return F.array_distinct(F.concat(tokenize(host, "host:"), tokenize(path, "path:")))


def generate_weak_labels(
    pages: DataFrame, seed_words: Iterable[str] = SEED_WORDS
) -> DataFrame:
    """Weakly label an unlabelled crawl: a ``url`` is ``blocked`` if its host has a seed word.

    Rule mining can then find tokens that co-occur with the seeds and generalize to related sites.
    """
    seeds = nested_literal([f"host:{word}" for word in seed_words], "array<string>")
    tokens = url_tokens(extract_host(F.col("url")), F.lit(""))
    return pages.select("url", F.arrays_overlap(tokens, seeds).alias("blocked"))


@scratch()
def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_count: int = 3,
    min_confidence: float = 0.9,
    max_rules: int = 100_000,
) -> list[TokenRule]:
    """Mine the minimal token itemsets that predict ``blocked`` for a ``url``.

    FP-growth finds itemsets that meet both ``min_support`` and ``min_count`` among blocked URLs.
    These are then counted across all labelled URLs. An itemset becomes a rule if it reaches
    ``min_confidence`` and no proper subset does. Unlabelled rows are ignored, and rows are not
    deduplicated. Raises ``ValueError`` if there are more than ``max_rules`` frequent itemsets.
    """
    url = F.col("url")
    baskets = stored(
        labelled.filter(F.col("blocked").isNotNull()).select(
            url_tokens(extract_host(url), extract_path(url)).alias("tokens"), "blocked"
        ),
        "url-tokens",
    )
    blocked = baskets.filter("blocked")
    if (total := blocked.count()) < min_count:
        return []
    fp_growth = FPGrowth(
        itemsCol="tokens", minSupport=max(min_support, (min_count - 0.5) / total)
    )
    itemsets = fp_growth.fit(blocked).freqItemsets.limit(max_rules + 1).collect()
    if len(itemsets) > max_rules:
        raise ValueError(
            f"Over {max_rules} token combinations are frequent; raise min_support"
        )

    candidates = [TokenRule(tuple(sorted(row["items"])), 0.0, 0) for row in itemsets]
    rule_rows = (
        baskets.select(
            F.inline(_match_token_rules(F.col("tokens"), candidates)), "blocked"
        )
        .groupBy("tokens")
        .agg(
            F.avg(F.col("blocked").cast("int")).alias("confidence"),
            F.count("*").alias("support"),
        )
        .filter(F.col("confidence") >= min_confidence)
        .collect()
    )
    rules = {
        tuple(row.tokens): TokenRule(tuple(row.tokens), *row[1:]) for row in rule_rows
    }
    return sorted(
        rule
        for tokens, rule in rules.items()
        if not any(
            subset in rules
            for n in range(len(tokens))
            for subset in combinations(tokens, n)
        )
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], token_rules: Sequence[TokenRule]
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the longest matching site ``rule``, the ``verdict``,
    and the ``tokens`` and ``confidence`` of the highest-confidence matching token rule. Site rules
    take precedence; if none matches, any matching token rule blocks the page. If two site rules
    share a host and path, block overrides allow.

    Returns one row per input row, including duplicates and rows with a null id. Other columns are
    ignored. A null or empty URL, or one without ``://``, has an empty host and path and is allowed.
    """
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    parsed = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    matched = parsed.select(
        "*",
        _longest_site_rule(host, path, site_rules).alias("site"),
        url_tokens(host, path).alias("tokens"),
    ).withColumn("mined", F.array_max(_match_token_rules(F.col("tokens"), token_rules)))
    token_verdict = F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
    verdict = F.coalesce("site.verdict", token_verdict).alias("verdict")
    return matched.select(
        "page_id",
        "host",
        "path",
        "site.rule",
        verdict,
        "mined.tokens",
        "mined.confidence",
    )


def _longest_site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    index = defaultdict(list)
    for rule in rules:
        name = rule.host + rule.path
        index[rule.host].append({"length": len(name), "rule": name, **rule._asdict()})
    depth = max((name.count(".") + 1 for name in index), default=1)
    suffixes = F.array([F.substring_index(host, ".", -n) for n in range(1, depth + 1)])
    fields = "length int, verdict string, rule string, path string"
    matches = F.filter(
        _look_up_postings(suffixes, index, fields),
        lambda rule: path.startswith(rule.path),
    )
    return F.array_max(matches)


def _match_token_rules(tokens: Column, rules: Sequence[TokenRule]) -> Column:
    """Return the rules matching ``tokens``, indexing each by its rarest token across all rules."""
    counts = Counter(token for rule in rules for token in rule.tokens)
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=counts.get)].append(rule._asdict())
    candidates = _look_up_postings(
        tokens, index, "confidence double, tokens array<string>"
    )
    return F.filter(
        candidates, lambda rule: F.size(F.array_except(rule.tokens, tokens)) == 0
    )


def _look_up_postings(
    keys: Column, index: Mapping[str, list[dict]], fields: str
) -> Column:
    """Return all postings for ``keys`` from an inverted index.

    Spark map lookups are linear scans, so the index is embedded as a literal array of hash buckets.
    """
    buckets = [[] for _ in range(2 * len(index) + 1)]
    for key, entries in index.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)] += [
            {"key": key, **e} for e in entries
        ]
    table = nested_literal(buckets, f"array<array<struct<{fields}, key string>>>")

    def get_postings(key: Column) -> Column:
        bucket = F.get(table, (F.crc32(key) % len(buckets)).cast("int"))
        return F.filter(bucket, lambda entry: entry.key == key)

    return F.flatten(F.transform(keys, get_postings))
