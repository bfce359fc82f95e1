"""Classify URLs with allow and block rules, using only DataFrame operations.

A rule consists of a regular expression over the concatenated host and path, plus the literal *tokens* that every
match must contain. A token is a lowercased run of ASCII letters and digits. Each rule is indexed by the token that
occurs in the fewest URLs. URLs are joined to the index on token, so only candidate rules are evaluated.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.operators.skew import join_lookups
from feedgauge.workspace import materialize, replace_materialized

ALLOW, BLOCK = "allow", "block"

# Sentinel token added to every URL. It is the index key for rules with no literal token.
_MATCH_ALL_TOKEN = ""


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``host, path, verdict`` rows, named by host plus path. The longest name ranks highest.

    A rule matches URLs on its host or any subdomain that have its path as a prefix. A null path is treated as empty.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    name = F.concat(host, path)
    regex = F.concat(
        F.lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        F.lit(r"(?![^/])"),
        _escape_regex(path),
    )
    return _build_rules(
        sites,
        name,
        regex,
        F.concat(host, F.lit("/"), path, F.lit("*")),
        rank=F.length(name),
    )


def build_wildcard_rules(patterns: DataFrame) -> DataFrame:
    """Build unanchored, ASCII case-insensitive rules from ``pattern, verdict`` rows.

    ``*`` matches any sequence of characters, and ``^`` matches the start, the end or one non-alphanumeric character.
    These rules rank below every site rule.
    """
    pattern = F.col("pattern")
    wildcard_regex = F.replace(_escape_regex(pattern), F.lit(r"\*"), F.lit(".*"))
    regex = F.concat(
        F.lit("(?is)"),
        F.replace(wildcard_regex, F.lit(r"\^"), F.lit(r"(?:\A|[^a-z0-9]|\z)")),
    )
    return _build_rules(
        patterns,
        pattern,
        regex,
        F.concat(F.lit("*"), pattern, F.lit("*")),
        rank=F.lit(-1),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id, url, host, path, rule, verdict`` for every row, using the highest-ranked matching rule.

    ``rules`` is any union of ``build_site_rules`` and ``build_wildcard_rules`` outputs. Rank ties go to block rules,
    then to the name that sorts last. If no rule matches, ``rule`` is null and the verdict is ``default``. A null or
    malformed URL has an empty host and path. Duplicate rows are preserved but evaluated only once. Long URLs are
    not truncated, other columns are ignored, and empty input returns no rows.
    """
    parsed = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    address = F.col("address")
    addresses = materialize(
        parsed.select(F.concat("host", "path").alias("address")).distinct()
    )
    tokens = addresses.select(
        address,
        F.explode(
            F.array_union(_tokenize(address), F.array(F.lit(_MATCH_ALL_TOKEN)))
        ).alias("token"),
    )
    rule_index = build_rule_index(rules, tokens)

    priority = F.struct(
        "rank", (F.col("verdict") == BLOCK).alias("blocks"), "rule", "verdict"
    )
    best_matches = replace_materialized(
        join_lookups(tokens, (rule_index, ["token"]))
        .where(F.regexp_like(address, F.col("expression")))
        .groupBy(_address_join_key(address))
        .agg(F.max(priority).alias("winner")),
        addresses,
        rule_index,
    )
    return join_lookups(
        parsed.select("*", _address_join_key(F.concat("host", "path"))),
        (best_matches, ["key"]),
        how="left",
    ).select(
        *parsed.columns,
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Materialize the distinct rules, each keyed by its rarest ``token`` in ``url_tokens`` (the longest on ties)."""
    return materialize(
        rules.withColumn("token", F.explode("tokens"))
        .join(url_tokens.groupBy("token").count(), "token", "left")
        .groupBy("rule", "verdict", "rank", "expression")
        .agg(
            F.min_by(
                "token",
                F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token"),
            ).alias("token")
        )
    )


def _build_rules(
    source: DataFrame, name: Column, regex: Column, glob_pattern: Column, rank: Column
) -> DataFrame:
    """Build rules with their required tokens, dropping rows with a null name or verdict.

    ``glob_pattern`` has a ``*`` wherever a match can extend. Tokens next to a ``*`` may be partial and are excluded.
    """
    required_tokens = F.array_remove(
        _tokenize(F.regexp_replace(glob_pattern, r"[A-Za-z0-9]*\*[A-Za-z0-9]*", "*")),
        _MATCH_ALL_TOKEN,
    )
    return source.select(
        name.alias("rule"),
        "verdict",
        rank.alias("rank"),
        regex.alias("expression"),
        F.when(F.size(required_tokens) > 0, required_tokens)
        .otherwise(F.array(F.lit(_MATCH_ALL_TOKEN)))
        .alias("tokens"),
    ).dropna(subset=["rule", "verdict"])


def _tokenize(text: Column) -> Column:
    return F.split(_ascii_lower(text), "[^a-z0-9]+")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _address_join_key(address: Column) -> Column:
    """Hash an address to a fixed-width join key, so that a table's row count bounds its size."""
    return F.unhex(F.sha2(address, 224)).alias("key")
