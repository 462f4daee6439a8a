"""Allow or block URLs using pattern rules, each indexed by its rarest literal token.

A token is a maximal run of ASCII letters and digits. A URL can only match a rule if it contains all
of the rule's literal tokens, so each rule is indexed by the token found in the fewest URLs. Each
URL's tokens then select a few candidate rules, and only their regular expressions are evaluated.
The lookup is a join, so it scales to millions of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicrec.llm.joins import materialize_lookup_table
from topicrec.operators.joins import skew_join
from topicrec.sources.scratch import materialize

RULES = "host string, path string, verdict string, priority int"
ALLOW, BLOCK = "allow", "block"
# A rule with no complete literal token must be evaluated against every URL.
MAX_UNINDEXED_RULES = 50
_CATCH_ALL_TOKEN = ""
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and rule priority for each (page_id, url) row.

    The host follows the first ``://``, with ASCII letters lowercased; the path ends before ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``.

    Rules use the ``RULES`` schema. A rule matches its host and any subdomain when its path is a
    prefix of the URL's path. ``*`` is a wildcard and ``^`` matches a token boundary. An empty or
    null host or path matches everything. Matching rules are ranked by highest priority (null is 0),
    then longest rule, then block over allow. If no rule matches, the verdict is ``default``.
    """
    url_pattern = r"(?s)://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        _lower(F.regexp_extract(url, url_pattern, 1)).alias("host"),
        F.regexp_extract(url, url_pattern, 2).alias("path"),
    )
    address = F.concat("host", "path")
    url_tokens = F.regexp_extract_all(_lower(address), F.lit("[a-z0-9]+"), 0)
    join_keys = F.array_append(F.array_distinct(url_tokens), _CATCH_ALL_TOKEN)
    tokens = parsed_urls.select("host", "path", F.explode(join_keys).alias("token"))

    candidates = skew_join(tokens, index_rules(rules, tokens), "token")
    precedence = F.struct(
        "priority", F.length("rule").alias("length"), "verdict", "rule"
    )
    matches = candidates.where(F.regexp_like(address, F.col("regex")))
    best_matches = matches.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )
    return skew_join(parsed_urls, best_matches, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
        "winner.priority",
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by its rarest ``token`` in ``url_tokens`` (the longest on ties)."""
    compiled = materialize(_compile_rules(rules), "rules")
    n_unindexed, n_invalid = compiled.agg(
        F.count_if(F.array_contains("tokens", _CATCH_ALL_TOKEN)),
        F.count("*") - F.count_if(F.col("verdict").isin(ALLOW, BLOCK)),
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules have a verdict other than {ALLOW} or {BLOCK}"
        )
    if n_unindexed > MAX_UNINDEXED_RULES:
        raise ValueError(
            f"At most {MAX_UNINDEXED_RULES} rules may lack a whole literal token"
        )

    rule_tokens = compiled.withColumn("token", F.explode("tokens")).drop("tokens")
    token_lookup = materialize_lookup_table(
        rule_tokens.select("token").distinct(), "rule-tokens"
    )
    frequencies = (
        skew_join(url_tokens, token_lookup, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    index = (
        skew_join(rule_tokens, frequencies, "token", "left")
        .groupBy("rule", "regex", "verdict", "priority")
        .agg(F.min(sort_key)["token"].alias("token"))
    )
    return materialize_lookup_table(index, "rule-index")


def _lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _compile_rules(rules: DataFrame) -> DataFrame:
    host = _lower(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    host_pattern = F.when(host == "", F.lit("*")).otherwise(host)
    regex = F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"),
        _as_regex(host_pattern, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _as_regex(path, ".*"),
    )
    # Paths match by prefix, so the rule's last token may be only part of a URL token.
    pattern = _lower(F.concat(host_pattern, F.lit("^"), path, F.lit("*")))
    tokens = F.regexp_extract_all(
        pattern, F.lit("(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"), 0
    )
    return rules.select(
        F.concat(host, path).alias("rule"),
        regex.alias("regex"),
        "verdict",
        F.coalesce("priority", F.lit(0)).alias("priority"),
        F.when(F.size(tokens) > 0, tokens)
        .otherwise(F.array(F.lit(_CATCH_ALL_TOKEN)))
        .alias("tokens"),
    ).distinct()


def _as_regex(pattern: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = F.replace(
        escaped, F.lit("^"), F.lit(r"(?:(?<!\p{Alnum})|(?!\p{Alnum}))")
    )
    return F.replace(with_boundaries, F.lit("*"), F.lit(wildcard))
