"""URL filtering by many pattern rules, of which each URL tries only a few.

A rule names literal words, or parts of words in the host, that every URL it fits contains. It
is filed under the one that is rarest among the URLs at hand; a URL fetches the rules filed under
its own words and parts, and only those regular expressions run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.storage import store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORDS = "[^a-z0-9]+"
# Characters of a part of a host under which rules are filed.
PART = 4


@dataclass(frozen=True)
class Rule:
    """``verdict`` ("allow" or "block") for URLs whose ``host/path`` matches ``pattern``. Every
    such URL holds ``words``, each bounded by other characters than letters and digits or, if
    it has ``PART`` characters, anywhere in the host.
    Of the rules that fit, the one with the largest ``weight`` holds."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    weight: int


def host_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for ``host`` and its subdomains where the path starts with ``path``. The longest
    such rule holds, and any of them before pattern rules."""
    whole_parts = path.lower().rpartition("/")[0]
    words = [word for word in re.split(WORDS, f"{host}/{whole_parts}") if word]
    pattern = rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}"
    return Rule(host + path, verdict, pattern, tuple(words), 1000 + len(host + path))


def stem_rule(stem: str) -> Rule:
    """Block hosts that hold ``stem`` anywhere, also within a longer word."""
    return Rule(stem, "block", rf"^[^/]*{stem}", (stem[:PART],), len(stem))


def word_rule(*words: str) -> Rule:
    """Block hosts that hold ``words`` one after another, joined by hyphens. If one of them has
    ``PART`` letters, they may also be written together and a number may follow."""
    parts = tuple(word[:PART] for word in words if len(word) >= PART)
    hyphen, number = ("-?", "[0-9]*") if parts else ("-", "")
    pattern = rf"^([^/]*[^a-z0-9/])?{hyphen.join(words)}{number}([^a-z0-9]|$)"
    name = "-".join(words)
    return Rule(name, "block", pattern, parts or words, len(name))


@dataclass(frozen=True)
class Topic:
    """How hosts of an unwanted topic are named: ``stems`` tell it anywhere in the host,
    ``alone`` as whole words, and ``marks`` only next to one of ``things``, in either order."""

    stems: tuple[str, ...]
    alone: tuple[str, ...]
    marks: tuple[str, ...]
    things: tuple[str, ...]

    def rules(self) -> list[Rule]:
        pairs = [pair for mark in self.marks for thing in self.things for pair in ((mark, thing), (thing, mark))]
        return [*map(stem_rule, self.stems), *(word_rule(word) for word in self.alone), *(word_rule(*pair) for pair in pairs)]


UNWANTED = {
    "gambling": Topic(
        ("casino", "poker", "jackpot", "roulette", "blackjack", "sportsbook"),
        ("bets", "betting"),
        ("free", "online", "lucky", "bonus", "sports", "win"),
        ("bet", "bets", "betting", "slots", "spins", "bingo", "lottery", "gambling"),
    ),
    "medicines": Topic(
        ("viagra", "levitra", "xanax", "tramadol"),
        ("cialis",),
        ("cheap", "buy", "online", "discount", "order", "diet"),
        ("pills", "meds", "tablets", "cialis", "steroids", "pharmacy"),
    ),
    "adult": Topic(
        ("hentai", "camgirl", "pornhub"),
        ("xxx", "porn", "porno", "escorts"),
        ("adult", "sex", "porn", "nude", "xxx"),
        ("x", "free", "video", "videos", "movies", "pics", "tube", "chat", "cams", "dating"),
    ),
    "advertising": Topic(
        ("doubleclick", "popunder"),
        ("adserver", "adservice"),
        ("ad", "ads", "banner", "banners", "popup"),
        ("track", "tracker", "tracking", "click", "clicks", "server", "network", "exchange", "delivery"),
    ),
    "link spam": Topic(
        (),
        ("backlinks",),
        ("link", "links", "spam", "seo", "backlink"),
        ("farm", "farms", "exchange", "seller", "cheap"),
    ),
}
BLOCKLIST = tuple(rule for topic in UNWANTED.values() for rule in topic.rules())


def _host(url: Column) -> Column:
    after = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(after, r"(?s)^([^/?#]*)", 1), UPPER, LOWER)


def _path(url: Column) -> Column:
    after = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    return F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, the ``rule`` that holds (null
    if none) and its ``verdict`` ("allow" if none).

    Null URLs and those without ``://`` have an empty host and path. URLs that occur again
    are judged once.
    """
    rows = pages.select(F.col(id_col), F.coalesce(url_col, F.lit("")).alias("_url"))
    rows = rows.select(id_col, _host(F.col("_url")).alias("host"), _path(F.col("_url")).alias("path"))
    places = rows.select("host", "path").distinct()
    whole = F.concat("host", "path")
    last = F.greatest(F.length("host") - (PART - 1), F.lit(1))
    parts = F.transform(F.sequence(F.lit(1), last), lambda at: F.col("host").substr(at, F.lit(PART)))
    words = F.array_union(F.split(F.translate(whole, UPPER, LOWER), WORDS), parts)
    # One row per word that a rule names, so its size depends on the rules alone.
    named = sorted({word for rule in rules for word in rule.words})
    tokens = places.select("host", "path", F.explode(words).alias("word")).where(F.col("word").isin(named))
    counted = tokens.groupBy("word").count().collect()
    count = {row["word"]: row["count"] for row in counted}
    filed = pages.sparkSession.createDataFrame(
        [(min(r.words, key=lambda w: (count.get(w, 0), w)), r.name, r.verdict, r.pattern, r.weight) for r in rules],
        "word string, rule string, verdict string, pattern string, weight int",
    )
    held = store(
        tokens.join(filed, "word")
        .where(F.rlike(whole, F.col("pattern")))
        .groupBy("host", "path")
        .agg(F.max(F.struct("weight", "rule", "verdict")).alias("held")),
        "url-verdicts",
    )
    return rows.join(held, ["host", "path"], "left").select(
        id_col,
        "host",
        "path",
        F.col("held.rule").alias("rule"),
        F.coalesce("held.verdict", F.lit("allow")).alias("verdict"),
    )
