"""Allow or block web pages by their address.

Explicit rules decide first.  The addresses they decide also teach a multinomial naive
Bayes model, which judges all others by the words of host and path.  Host names run
words together ("freebets"), so they are first split by a unigram Viterbi search: of all
ways to cut a name, take the one whose words are most probable by their counts in
the pages' text.

Pages are folded to distinct hosts and path shapes before any of this, and only substrings
that really occur as words reach the search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from propensity.sources.tables import materialize

#: No part of a host name between dots is longer, so no word in one is.
LONGEST_WORD = 63
#: What separates words and names, in any script: all but letters, their accents and digits.
_BETWEEN = r"[^\p{L}\p{M}\p{N}]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), _CAPITALS, _SMALL),
            F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Text of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, rule.text).otherwise(found)
    return found


def count_words(texts: DataFrame, text_col: str) -> DataFrame:
    """``(word, count)`` of the words in marked-up text, in any script and with digits, tags left out."""
    plain = F.regexp_replace(F.col(text_col), r"<[^>]*>", " ")
    words = texts.select(F.explode(F.split(F.lower(plain), _BETWEEN)).alias("word"))
    return words.where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").count()


def best_cut(name: str, words: dict[tuple[int, str], int], total: int) -> list[str]:
    """The most probable way to cut ``name`` into words.

    ``words`` holds the count of each known word by its place.  An unknown word of ``n`` letters has
    probability ``10 / (total * 10 ** n)``, with ``total`` at least 1000.
    """
    starts: dict[int, list[tuple[int, int]]] = {}
    for (at, word), count in words.items():
        starts.setdefault(at + len(word), []).append((at, count))
    # Of the best cut up to each letter: its score, and where its last word starts.
    best = [(0.0, 0)]
    log_total = math.log(max(total, 1_000))
    for end in range(1, len(name) + 1):
        options = [(best[at][0] + math.log(count) - log_total, at) for at, count in starts.get(end, [])]
        for at in range(max(0, end - LONGEST_WORD), end):
            options.append((best[at][0] - log_total + (1 - (end - at)) * math.log(10), at))
        best.append(max(options))
    cut, end = [], len(name)
    while end:
        cut.append(name[best[end][1]: end])
        end = best[end][1]
    return cut[::-1]


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``(name, words)`` of every distinct, non-empty ``name`` of lower-case letters and digits."""
    total = counts.agg(F.sum("count")).first()[0] or 0
    places = F.flatten(F.transform(F.sequence(F.lit(1), F.length("name")), lambda at: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - at + 1)),
        lambda size: F.struct((at - 1).alias("at"), F.substring("name", at, size).alias("word")))))
    parts = names.distinct().select("name", F.explode(places).alias("p")).select("name", "p.at", "p.word")
    known = parts.join(counts, "word", "left").groupBy("name").agg(F.collect_list(
        F.when(F.col("count").isNotNull(), F.struct("at", "word", "count"))).alias("known"))

    @F.pandas_udf("array<string>")
    def cut(name: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([best_cut(n, {(k["at"], k["word"]): k["count"] for k in own}, total)
                          for n, own in zip(name, known)], dtype=object)

    return known.select("name", cut("name", "known").alias("words"))


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               text_col: str = "html") -> DataFrame:
    """``(id, host, path, rule, verdict, block_score)`` of every row.

    ``rule`` is the longest rule that fits, else null; it decides the verdict.  Elsewhere the model
    does: ``block_score`` is its log-odds, and above 0 it blocks.  An address without words is judged by the share of blocked
    pages alone.  If the rules allow none of the pages, or block none, nothing is learned and the model allows.
    Numbers in a path count as one word, whatever their value.  Null addresses have an empty host and path.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    host, path = host_and_path(url)
    placed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    placed = placed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    shape = F.regexp_replace(F.lower("path"), r"\p{N}+", "0")
    placed = placed.withColumn("shape", shape)
    verdicts = F.create_map(*[F.lit(x) for r in rules for x in (r.text, r.verdict)]) if rules else None
    decided = verdicts[F.col("rule")] if rules else F.lit(None).cast("string")
    kinds = materialize(placed.withColumn("verdict", decided).groupBy("host", "shape", "verdict").count(), "url-kinds")

    names = kinds.select(F.explode(F.split(F.lower("host"), _BETWEEN)).alias("name")).where("name <> ''")
    segmented = segment_names(names, materialize(count_words(pages, text_col), "page-words"))
    hosts = kinds.select("host").distinct()
    host_words = (hosts.select("host", F.explode(F.split(F.lower("host"), _BETWEEN)).alias("name")).join(segmented, "name")
                  .select("host", F.explode("words").alias("word")))
    host_words = materialize(host_words.select("host", F.concat(F.lit("host:"), "word").alias("token")), "host-words")
    paths = kinds.select("shape").distinct()
    path_words = paths.select("shape", F.explode(F.split("shape", _BETWEEN)).alias("word")).where("word <> ''")
    path_words = path_words.select("shape", F.concat(F.lit("path:"), "word").alias("token"))

    taught = kinds.where("verdict is not null")
    pages_of = {r["verdict"]: r["n"] for r in taught.groupBy("verdict").agg(F.sum("count").alias("n")).collect()}
    if len(pages_of) < 2:
        judged = placed.withColumn("block_score", F.lit(0.0))
    else:
        per_host = taught.groupBy("host", "verdict").agg(F.sum("count").alias("n")).join(host_words, "host")
        per_path = taught.groupBy("shape", "verdict").agg(F.sum("count").alias("n")).join(path_words, "shape")
        blocked = F.sum(F.when(F.col("verdict") == "block", F.col("n")).otherwise(0))
        tokens = materialize(per_host.select("token", "verdict", "n").union(per_path.select("token", "verdict", "n"))
                             .groupBy("token").agg(blocked.alias("block"), (F.sum("n") - blocked).alias("allow")),
                             "url-tokens")
        sums = tokens.agg(F.sum("block").alias("block"), F.sum("allow").alias("allow"), F.count("*").alias("kinds")).first()
        odds = (F.log((F.col("block") + 1) / (sums["block"] + sums["kinds"]))
                - F.log((F.col("allow") + 1) / (sums["allow"] + sums["kinds"])))
        weights = tokens.select("token", odds.alias("odds"))
        host_odds = host_words.join(weights, "token").groupBy("host").agg(F.sum("odds").alias("host_odds"))
        path_odds = path_words.join(weights, "token").groupBy("shape").agg(F.sum("odds").alias("path_odds"))
        prior = math.log(pages_of["block"] / pages_of["allow"])
        judged = placed.join(host_odds, "host", "left").join(path_odds, "shape", "left").withColumn(
            "block_score", prior + F.coalesce("host_odds", F.lit(0.0)) + F.coalesce("path_odds", F.lit(0.0)))
    verdict = F.coalesce(decided, F.when(F.col("block_score") > 0, "block").otherwise("allow"))
    return judged.select("id", "host", "path", "rule", verdict.alias("verdict"), "block_score")
