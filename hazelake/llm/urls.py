"""Allow and block rules for page addresses.

A rule is a regular expression filed under one literal token: of those that every
matching address must hold, the one that is rarest in the addresses at hand. An
address fetches the rules filed under its own tokens, and only these run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
TOKEN = re.compile("[a-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """`pattern` is matched against host and path from their start; `tokens` are
    whole runs of a-z and 0-9 that every address it fits holds. `name` is reported."""

    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    name: str | None = None


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """Fits a host and its subdomains where the address's path starts with `path`."""
    literal = host + path
    tokens = TOKEN.findall(literal)
    if re.search("[a-z0-9]$", literal):
        tokens = tokens[:-1]  # the address may go on within the last token
    return Rule(r"(?:[^/]*\.)?" + re.escape(literal), tuple(tokens), verdict, literal)


def host_words(*words: str) -> Rule:
    """Blocks hosts that hold these words in this order, each between dots or hyphens."""
    inner = "[.-](?:[^/]*[.-])?".join(map(re.escape, words))
    return Rule(rf"(?:[^/]*[.-])?{inner}(?:[.:/-]|$)", words, BLOCK)


# Sites that an editor decides on; the longest fitting rule wins.
SITE_RULES = (
    site_rule("org", "/", ALLOW),
    site_rule("example.org", "/es/", BLOCK),
    site_rule("example.org", "/en/1", BLOCK),
    site_rule("com", "/fr/", ALLOW),
    site_rule("com", "/de/", BLOCK),
)
# Kinds of host that hold little text worth learning from: adverts, trackers, adult content, gambling, spam.
GENERAL_RULES = tuple(
    host_words(*words.split())
    for words in (
        "ads track", "ad server", "adserver", "doubleclick", "popads", "tracker",
        "adult", "porn", "xxx", "casino", "bets", "betting", "poker", "slots",
        "spam", "pills",
    )
)


def _part(url: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def _rarest_first(addresses: DataFrame, rules: tuple[Rule, ...]) -> dict[str, int]:
    """How many addresses hold each token of the rules; at most one row per such token."""
    wanted = sorted({t for rule in rules for t in rule.tokens})
    found = addresses.select(
        F.explode(
            F.array_intersect(F.regexp_extract_all(F.concat("host", "path"), F.lit("([a-z0-9]+)")), F.lit(wanted))
        ).alias("token")
    )
    return {row["token"]: row["count"] for row in found.groupBy("token").count().collect()}


def judge(
    pages: DataFrame,
    url_col: str = "url",
    site_rules: tuple[Rule, ...] = SITE_RULES,
    general_rules: tuple[Rule, ...] = GENERAL_RULES,
) -> DataFrame:
    """`pages` with `host`, `path`, `rule` and `verdict` (replacing columns of these names).

    The host follows the first `://`, A-Z lower-cased; both parts are empty for a
    null or an address without `://`. The longest fitting site rule decides and is
    named in `rule`. Else `rule` is null, and a fitting general rule blocks the
    page; all others are allowed.
    """
    lower = "abcdefghijklmnopqrstuvwxyz"
    parts = pages.drop(*[c for c in ("host", "path", "rule", "verdict") if c != url_col]).withColumns(
        {"host": F.translate(_part(url_col, 1), lower.upper(), lower), "path": _part(url_col, 2)}
    )
    rules = (*site_rules, *general_rules)
    counts = _rarest_first(parts, rules)
    filed: dict[str, list[tuple[int, re.Pattern]]] = {}
    for i, rule in enumerate(rules):
        token = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
        filed.setdefault(token, []).append((i, re.compile(rule.pattern)))

    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        names, verdicts = [], []
        for address in hosts + paths:
            fetched = [x for token in {"", *TOKEN.findall(address)} for x in filed.get(token, ())]
            fitting = [rules[i] for i, pattern in fetched if pattern.match(address)]
            named = max((r for r in fitting if r.name), key=lambda r: len(r.name), default=None)
            names.append(named and named.name)
            verdicts.append(named.verdict if named else BLOCK if fitting else ALLOW)
        return pd.DataFrame({"rule": names, "verdict": verdicts})

    decision = F.pandas_udf(decide, "rule string, verdict string")
    return parts.withColumn("__d", decision("host", "path")).select(
        *parts.columns, F.col("__d.rule").alias("rule"), F.col("__d.verdict").alias("verdict")
    )
