"""URL filter: pattern rules looked up by their rarest literal token.

A rule is a pattern and a verdict. In a pattern ``||`` at the start ties it to a
host or any of its subdomains, ``*`` stands for any characters, ``^`` for one
separator or the end, and everything else is literal. A pattern's *tokens* are
the letter-digit runs that any matching URL must hold as whole tokens. Each rule
is filed under the token that the fewest URLs hold; a URL's own tokens fetch the
rules filed under them, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.tables import read_table


class Rule(NamedTuple):
    """A pattern, ``allow`` or ``block``, and the name reported when it decides (None: unnamed)."""

    pattern: str
    verdict: str
    name: str | None = None


def host_rule(host_and_path: str, verdict: str) -> Rule:
    """A rule for a host, its subdomains and the paths that start with the given one."""
    return Rule("||" + host_and_path, verdict, host_and_path)


HOST_RULES = (
    host_rule("net/", "block"),
    host_rule("example.net/en/", "allow"),
    host_rule("example.com/de/", "block"),
    host_rule("org/fr/", "allow"),
)

# Words in a host or path that mark gambling, adult and scam sites.
UNWANTED_WORDS = ("casino", "poker", "betting", "slots", "porn", "xxx", "escort", "viagra", "payday", "warez")
WORD_RULES = tuple(Rule(f"^{word}^", "block") for word in UNWANTED_WORDS)

SCHEMA = "host string, path string, rule string, verdict string, pattern string"


def tokens_of(pattern: str) -> list[str]:
    """The whole tokens that every URL matching the pattern holds."""
    anchored = pattern.startswith("||")
    body = pattern[2:] if anchored else pattern
    # An end of the pattern that is neither anchored nor a separator may cut a longer token.
    guarded = ("/" if anchored else "*") + body + "*"
    return re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])", guarded)


def regex_of(pattern: str) -> re.Pattern:
    """The pattern as a regular expression over host + path."""
    anchored = pattern.startswith("||")
    parts = {"*": ".*", "^": r"(?:^|[^A-Za-z0-9]|$)"}
    body = "".join(parts.get(c) or re.escape(c) for c in (pattern[2:] if anchored else pattern))
    return re.compile((r"^(?:[^/]*\.)?" if anchored else "") + body, re.DOTALL)


def host_of(url: Column) -> Column:
    """Lower-cased (A-Z) text between the first ``://`` and the next ``/``, ``?``, ``#`` or end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(hosts_and_paths: Column, urls: DataFrame, wanted: list[str]) -> dict[str, int]:
    """How many URLs hold each of the rules' tokens, over all URLs."""
    tokens = F.array_intersect(F.split(hosts_and_paths, "[^A-Za-z0-9]+"), F.array(*map(F.lit, wanted)))
    rows = urls.select(F.explode(tokens).alias("token")).groupBy("token").count().collect()
    return {row["token"]: row["count"] for row in rows}


def judge_urls(pages: DataFrame, url_column: str = "url",
               rules: tuple[Rule, ...] = HOST_RULES + WORD_RULES) -> DataFrame:
    """Adds a struct ``judged`` (host, path, rule, verdict, pattern) to every row.

    Named rules go first: of those that match, the longest wins (then the
    smaller one by code point). Where none matches, the longest matching unnamed
    pattern gives the verdict and is reported as ``pattern``. URLs that no rule
    matches are allowed. A null URL or one without ``://`` has an empty host and
    path, which no shipped rule matches. Rows are never dropped or merged, and
    an existing column named ``judged`` is replaced.

    The driver holds only the rules and one count per rule token.
    """
    url = F.col(url_column)
    wanted = sorted({token for rule in rules for token in tokens_of(rule.pattern)})
    counts = token_counts(F.concat(host_of(url), path_of(url)), pages, wanted) if wanted else {}
    index: dict[str, list[int]] = {}
    unfiled: list[int] = []
    for i, rule in enumerate(rules):
        tokens = tokens_of(rule.pattern)
        if tokens:
            index.setdefault(min(tokens, key=lambda t: (counts.get(t, 0), t)), []).append(i)
        else:
            unfiled.append(i)
    regexes = [regex_of(rule.pattern) for rule in rules]
    rank = [(rule.name is not None, len(rule.pattern), [-ord(c) for c in rule.pattern]) for rule in rules]
    split = re.compile(r"[A-Za-z0-9]+")

    def decide(host: str, path: str) -> tuple:
        text = host + path
        candidates = [i for token in {*split.findall(text)} for i in index.get(token, ())]
        hits = [i for i in (*candidates, *unfiled) if regexes[i].search(text)]
        if not hits:
            return host, path, None, "allow", None
        best = rules[max(hits, key=rank.__getitem__)]
        return host, path, best.name, best.verdict, best.pattern

    @F.pandas_udf(SCHEMA)
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            yield pd.DataFrame([decide(h, p) for h, p in zip(hosts, paths)],
                               columns=["host", "path", "rule", "verdict", "pattern"], dtype=object)

    return pages.withColumn("judged", judge(host_of(url), path_of(url)))


def build_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL, with the rule or pattern that gave it."""
    pages = read_table(spark, root, "pages", ["page_id", "url"])
    return judge_urls(pages).select("page_id", "judged.*")
