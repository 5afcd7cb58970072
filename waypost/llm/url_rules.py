"""URL allow and block rules, implemented with built-in Spark functions only.

A rule is a host followed by a path prefix, such as ``example.com/de/``. It matches that host and all of
its subdomains. A ``*`` matches any characters within the host or within the path, so ``*/ads/`` matches
every host. The longest matching rule takes precedence.

Testing every rule against every URL would not scale to real blocklists. Each rule is therefore indexed by
one token that any matching URL must contain, choosing the least frequent in the input. Joining on a URL's
tokens yields a few candidate rules, and only their regular expressions are evaluated.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.operators.joins import fits_broadcast, salted_join
from waypost.sources.workspace import materialize, tidied

ALLOW, BLOCK = "allow", "block"

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# An alphanumeric run in a rule is guaranteed to be a whole URL token unless it is adjacent to a wildcard.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Added to every URL, and used as the index key for rules that have no whole token.
_MATCH_ALL_TOKEN = ""


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame of ``rule`` and ``verdict`` from a small mapping. Read large lists from files instead."""
    rule_array, verdict_array = (
        F.lit(list(values)).cast("array<string>")
        for values in (verdicts, verdicts.values())
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(rule_array, verdict_array)))
        .toDF("rule", "verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_url(url: str | Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty if the URL is null or lacks ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _extract_tokens(host: Column, path: Column, pattern: str) -> Column:
    """Extract distinct tokens. Path tokens get a ``/`` prefix, since the same word means something else in a host."""
    host_tokens, path_tokens = (
        F.regexp_extract_all(part, F.lit(pattern), 0) for part in (host, path)
    )
    prefixed_path_tokens = F.transform(
        path_tokens, lambda token: F.concat(F.lit("/"), token)
    )
    return F.array_distinct(
        F.concat(F.array(F.lit(_MATCH_ALL_TOKEN)), host_tokens, prefixed_path_tokens)
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\\.^$|?+()\[\]{}]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Index each ``rule`` by its ``token`` with the lowest ``count``, with its ``verdict`` and regex ``expression``."""
    rules = (
        rules.filter("rule <> ''")
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select("rule", "verdict")
    )
    host = _ascii_lower(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", "(?s)/.*", 0)
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    # Rule paths match by prefix, so treat them as ending in a wildcard.
    tokens = _extract_tokens(host, F.concat(path, F.lit("*")), _WHOLE_TOKEN_PATTERN)
    rule_tokens = rules.select(
        "*", regex.alias("expression"), F.explode(tokens).alias("token")
    )
    token_order = F.struct(
        F.col("token") == _MATCH_ALL_TOKEN,
        F.coalesce("count", F.lit(0)),
        -F.length("token"),
        "token",
    )
    return (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("rule", "verdict", "expression")
        .agg(F.min_by("token", token_order).alias("token"))
    )


@tidied
def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each page.

    ``rules`` has the columns ``rule`` and ``verdict``. Ties in rule length are broken in favour of block rules,
    then by code point order. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null, empty or malformed ``url`` has an empty host and path, and long URLs are not truncated. Duplicate
    rows and rows with a null id are preserved. Rules are deduplicated, and those that are null, empty or have an
    unknown verdict are ignored. No other columns are read. Empty input produces an empty result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default must be {ALLOW} or {BLOCK}: {default}")
    urls = materialize(
        pages.select(F.struct("page_id", *split_url("url")).alias("url"))
    )
    tokens = urls.select(
        "url",
        F.explode(
            _extract_tokens(F.col("url.host"), F.col("url.path"), _TOKEN_PATTERN)
        ).alias("token"),
    )
    token_counts = materialize(tokens.groupBy("token").count())
    rule_index = materialize(index_rules(rules, token_counts))
    if fits_broadcast(rule_index):
        candidates = tokens.join(F.broadcast(rule_index), "token")
    else:
        candidates = salted_join(tokens, rule_index, "token", token_counts)
    precedence = F.struct(
        -F.length("rule"), F.col("verdict") != BLOCK, "rule", "verdict"
    )
    best_matches = (
        candidates.filter(F.regexp_like(F.concat("url.host", "url.path"), "expression"))
        .groupBy("url")
        .agg(F.min(precedence).alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default))
    return urls.join(best_matches, "url", "left").select(
        "url.*", "winner.rule", verdict.alias("verdict")
    )
