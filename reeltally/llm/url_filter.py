"""Allowing and blocking URLs by any number of rules, with built-in functions only.

Every rule becomes a regular expression and is indexed under one of its literal tokens: the one
that the fewest URLs have. The tokens of a URL fetch its candidate rules by an equality join, and
only those expressions are run. A rule without a whole token is a candidate for every URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    struct,
    substring_index,
    when,
)

from reeltally.llm.corpus import ascii_lower
from reeltally.operators.aggregates import count_by
from reeltally.operators.joins import join_semi, lookup
from reeltally.sources.scratch import materialize

# Patterns for gambling, pharmacy spam, pornography, link farms and advertising servers.
BLOCKLIST_PATTERNS = (
    "^casino^",
    "^poker^",
    "^free^bets^",
    "^cheap^pills^",
    "^viagra^",
    "^adult^x^",
    "^porn^",
    "^xxx^",
    "^link^farm^",
    "^spam^farm^",
    "^ads^track",
    "^adserver^",
)

_ANY_URL = ""
_TOKEN = "[a-z0-9]+"
_WHOLE_TOKEN = f"(?<=[^a-z0-9*]){_TOKEN}(?=[^a-z0-9*])"


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rules like ``example.net/en/``, each with a ``verdict``.

    A rule fits its host and all subdomains, if the URL's path starts with the rule's. The case of
    the path counts. Without a slash, it fits any path.
    """
    host = ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    ending = when(path == "", r"(?:/|\z)").otherwise(_escape_regex(path))
    regex = concat(lit(r"\A(?:[^/]*\.)?"), _escape_regex(host), ending)
    literal = concat(lit("."), host, lit("/"), path)
    return _compile_rules(rules, regex, literal, is_site=True)


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile patterns that may fit anywhere in host and path, in either case.

    ``*`` stands for any text, and ``^`` for either end or one character other than A-Z and 0-9.
    """
    regex = replace(_escape_regex(col("rule")), lit(r"\*"), lit(".*"))
    regex = replace(regex, lit(r"\^"), lit(r"(?:[^a-z0-9]|\A|\z)"))
    return _compile_rules(
        rules, concat(lit("(?is)"), regex), col("rule"), is_site=False
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    ``rules`` is a union of compiled rules. Site rules come before patterns, then the longest
    wins, then ``block``. The winner is in ``rule`` or ``pattern``; with none, the verdict is
    ``default``. A URL that is null or lacks ``://`` has an empty host and path. Repeated rows and
    null ids are judged like any other. Rules with a null and other columns are ignored. Long URLs
    are matched whole, and an empty table gives no rows.
    """
    host = ascii_lower(regexp_extract("url", "://([^/?#]*)", 1))
    path = regexp_extract("url", "://[^/?#]*([^?#]*)", 1)
    parts = pages.select("page_id", coalesce("url", lit("")).alias("url"))
    parts = parts.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("address", concat("host", "path"))

    candidates = find_candidate_rules(
        parts.select("address"), materialize(rules, "rules")
    )
    fitting = candidates.filter(regexp_instr("address", col("regex")) > 0)
    precedence = struct("is_site", length("rule").alias("length"), "verdict", "rule")
    winners = fitting.groupBy("address").agg(F.max(precedence).alias("winner"))
    return lookup(parts, materialize(winners, "winners"), "address", "left").select(
        "page_id",
        "host",
        "path",
        when(col("winner.is_site"), col("winner.rule")).alias("rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
        when(~col("winner.is_site"), col("winner.rule")).alias("pattern"),
    )


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Each ``address`` (host and path) with the rules whose rarest token it has."""
    tokens = regexp_extract_all(ascii_lower(col("address")), lit(_TOKEN), 0)
    tokens = array_union(tokens, array(lit(_ANY_URL)))
    present = addresses.select("address", explode(tokens).alias("token"))

    literals = rules.withColumn("token", explode("tokens"))
    usage = count_by(
        join_semi(present.select("token"), literals, "token"), ["token"], "urls"
    )
    rarity = struct(coalesce("urls", lit(0)), -length("token"), "token")
    index = (
        lookup(literals, usage, "token", "left")
        .groupBy("rule", "verdict", "is_site", "regex")
        .agg(min_by("token", rarity).alias("token"))
    )
    return lookup(present, materialize(index, "rule-index"), "token")


def _compile_rules(
    rules: DataFrame, regex: Column, literal: Column, is_site: bool
) -> DataFrame:
    """Only a token with a separator on both sides is sure to be a whole token of a fitting URL."""
    whole = regexp_extract_all(ascii_lower(literal), lit(_WHOLE_TOKEN), 0)
    return rules.dropna(subset=["rule", "verdict"]).select(
        "rule",
        "verdict",
        lit(is_site).alias("is_site"),
        regex.alias("regex"),
        array_append(whole, _ANY_URL).alias("tokens"),
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
