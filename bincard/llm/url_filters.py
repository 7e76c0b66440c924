"""Allow or block URLs with pattern rules, using only DataFrame operations.

Patterns are matched against the lowercased host followed by the unmodified path and query.
They use the common filter list syntax:

- ``*`` matches any text, and ``^`` matches a separator or the end of the address;
- a leading ``||`` anchors the pattern to the start of the host or one of its parent domains;
- a leading or trailing ``|`` anchors it to the start or end of the address.

Evaluating every rule against every URL would not scale. Instead, each rule is indexed by one
*token*, an alphanumeric sequence that every matching URL must contain, choosing the token that is
rarest among the URLs. URLs are joined to this index by token, so only candidate regexes are evaluated.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    ifnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from bincard.llm.literals import literal_table
from bincard.llm.words import ascii_lower
from bincard.scratch import materialize

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    name: str
    pattern: str
    action: str
    priority: int = 0


# Domain name prefixes that indicate advertising, gambling, pornography or spam.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "casino",
    "cheap-pills",
    "free-bets",
    "porn",
    "spam",
    "xxx",
)
# URLs that rarely yield useful training text: account pages, shopping carts, downloads and the hosts above.
UNWANTED_PATTERNS = (
    "/wp-admin/",
    "/wp-login.php^",
    "/login^",
    "/cart^",
    "/checkout^",
    "^sessionid=",
    ".exe^",
    ".apk^",
    ".torrent^",
    *(
        template.format(word)
        for word in UNWANTED_HOST_WORDS
        for template in ("||{}.", "||{}-")
    ),
)

_TOKEN_CHARACTER = "A-Za-z0-9"
# Catch-all token added to every URL. Rules with no complete token are indexed under it.
_ANY_URL = ""


def site_rule(action: str, host: str, path: str = "/", priority: int = 1) -> Rule:
    """Build a rule matching URLs on a host or its subdomains whose path starts with ``path``."""
    if not path.startswith("/") or set(host + path) & set("*^|?#"):
        raise ValueError(f"{host}{path} is not a plain host followed by a path")
    return Rule(f"{host}{path}", f"||{host.lower()}{path}", action, priority)


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    return literal_table(
        spark, rules, "name string, pattern string, action string, priority int"
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify the ``(page_id, url)`` rows of ``pages`` using a table with the :class:`Rule` schema.

    Returns ``page_id``, ``host``, ``path``, the winning ``rule`` name and the ``verdict`` for every
    row, including duplicates and rows with a null ID. Matching rules are ranked by highest priority,
    then longest pattern, then block over allow, then greatest name. If no rule matches, the verdict
    is ``default``. A URL that is null or has no ``://`` gets an empty host and path. Rules without
    a pattern or action are ignored, and a null priority ranks lowest. Other columns are not read.
    """
    addresses = pages.select("page_id", *_parse_url(col("url")))
    tokens = array_union(
        split("address", f"[^{_TOKEN_CHARACTER}]+"), array(lit(_ANY_URL))
    )
    url_tokens = addresses.select("page_id", "address", explode(tokens).alias("token"))

    # Materializing the index gives Spark its actual size, so it is broadcast only if it is small.
    # Otherwise Spark splits the skewed partitions of frequent tokens.
    rule_index = materialize(_index_by_rarest_token(_compile_rules(rules), url_tokens))
    matches = url_tokens.join(rule_index, "token").where(
        regexp_like("address", col("expression"))
    )
    precedence = struct(
        "priority", length("pattern"), col("action") == BLOCK, "name", "action"
    )
    best_matches = matches.groupBy(
        col("page_id").alias("judged_id"), col("address").alias("judged")
    ).agg(F.max(precedence).alias("winner"))
    return addresses.join(
        best_matches, expr("page_id <=> judged_id AND address = judged"), "left"
    ).select(
        "page_id",
        "host",
        "path",
        col("winner.name").alias("rule"),
        ifnull("winner.action", lit(default)).alias("verdict"),
    )


def _parse_url(url: Column) -> list[Column]:
    host, path, query = (
        regexp_extract(ifnull(url, lit("")), "://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    address = concat(ascii_lower(host), path, query)
    return [
        ascii_lower(host).alias("host"),
        path.alias("path"),
        address.alias("address"),
    ]


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate the valid rules and add each rule's regex ``expression`` and complete ``tokens``."""
    pattern = col("pattern")
    body = regexp_replace(pattern, r"\A\|\|?|\|\z", "")
    escaped = regexp_replace(body, r"[\\.\[\]{}()+?$|]", r"\\$0")
    translated = replace(
        replace(escaped, lit("*"), lit(".*")), lit("^"), lit(r"(?:[^\w.%-]|\z)")
    )
    start_anchor = when(pattern.startswith("||"), r"\A(?:[^/?]*\.)?").when(
        pattern.startswith("|"), r"\A"
    )
    expression = concat_ws(
        "", lit("(?s)"), start_anchor, translated, when(pattern.endswith("|"), r"\z")
    )

    # An alphanumeric sequence next to a wildcard or an unanchored end may be only part of a URL token.
    token_pattern = (
        f"(?<=[^{_TOKEN_CHARACTER}*])[{_TOKEN_CHARACTER}]+(?=[^{_TOKEN_CHARACTER}*])"
    )
    valid_rules = (
        rules.select(*Rule._fields)
        .where("pattern <> '' AND action IS NOT NULL")
        .distinct()
    )
    return valid_rules.withColumns(
        {
            "expression": expression,
            "tokens": regexp_extract_all(pattern, lit(token_pattern), 0),
        }
    )


def _index_by_rarest_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by whichever of its tokens appears in the fewest URLs."""
    rule_tokens = materialize(rules.withColumn("token", explode_outer("tokens")))
    matched_tokens = url_tokens.join(rule_tokens.select("token"), "token", "semi")
    token_counts = rule_tokens.join(
        matched_tokens.groupBy("token").count(), "token", "left"
    )
    sort_key = struct(ifnull("count", lit(0)), -length("token"), "token")
    rarest_token = ifnull(F.min(sort_key)["token"], lit(_ANY_URL))
    return token_counts.groupBy(*Rule._fields, "expression").agg(
        rarest_token.alias("token")
    )
