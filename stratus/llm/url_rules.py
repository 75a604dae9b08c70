"""Judge urls by pattern rules, of which each url meets only a few.

Every rule is filed under one word that any matching url must contain: the one that fewest
urls of the table contain. The words of a url fetch its candidate rules, and only those run
their regular expression. DataFrame functions only."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """`pattern` is searched in host + path; `words` are lower-case runs of letters and digits
    that stand whole in every url it matches. Of several matching rules, the first by
    `priority` (higher first), then by name, decides."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    priority: int = 0


def path_rule(verdict: str, rule: str) -> Rule:
    """A rule like `example.org/en/`: that host or a subdomain of it, and a path that starts
    like the rule's. Longer rules come first, and all of them before patterns for words."""
    ended = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", rule.lower())
    return Rule(rule, verdict, rf"^([^/]*\.)?{re.escape(rule)}", tuple(ended), 1000 + len(rule))


def host_word_rule(word: str) -> Rule:
    """Block hosts with a name that has `word` as one of its parts, as in www.cheap-word.com."""
    return Rule(f"host:{word}", "block", rf"^([^/]*[^a-z0-9/])?{re.escape(word)}([^a-z0-9]|$)", (word,))


#: Words of host names that sell, bet, advertise or spam.
BLOCKED_HOST_WORDS = ("ads", "bets", "casino", "pills", "porn", "spam")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; path: from
    there up to `?`, `#` or the end. Both empty without `://` or for null."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """The rows of `pages` (page_id, url) with host, path, rule (the deciding rule's name, or
    null) and verdict (the rule's, or `otherwise`). Null and malformed urls have an empty host
    and path, meet no rule and get `otherwise`. Paths are compared as they are written."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    # Each distinct address is judged once.
    urls = parts.filter("host <> ''").select("host", "path").distinct().withColumn("address", F.concat("host", "path"))
    words = urls.select("*", F.explode(F.array_distinct(F.split(F.lower("address"), "[^a-z0-9]+"))).alias("word"))
    if any(not r.words for r in rules):
        raise ValueError("a rule without a whole word can't be looked up")
    met = {r.word: r["count"] for r in words.filter(F.col("word").isin(sorted({w for r in rules for w in r.words}))).groupBy("word").count().collect()}
    index = [(min(r.words, key=lambda w: (met.get(w, 0), w)), r.name, r.verdict, r.pattern, r.priority) for r in rules]
    index = pages.sparkSession.createDataFrame(index, "word string, rule string, verdict string, pattern string, priority int")
    fitting = words.join(index, "word").filter(F.expr("address rlike pattern"))
    best = fitting.groupBy("host", "path").agg(F.min_by(F.struct("rule", "verdict"), F.struct(-F.col("priority"), "rule")).alias("best"))
    return parts.join(best, ["host", "path"], "left").select("page_id", "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
