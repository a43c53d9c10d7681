"""Quality rules whose thresholds keep the false rejection of good documents under control.

Each rule measures one symptom of junk (symbols per word, repeated lines, repeated
passages, very long or very short words) and rejects texts beyond a cutoff.  Labelled
documents decide how strict a rule may be in each stratum (say, a language).  A cutoff is
allowed if an exact binomial test shows, at the given confidence, that it rejects at
most the permitted share of good documents.  For each rule the test starts at the
mildest cutoff and goes stricter until it first fails; in that order all cutoffs that
passed hold together.  Over rules and strata the error level is divided evenly (Bonferroni),
and the permitted share is divided over the rules, so it bounds the rules' joint effect.

Among the allowed cutoffs the one that rejects most labelled junk is taken, where a
good document lost counts as much as ``GOOD_WEIGHT`` pieces of junk caught.  A stratum with too few
good labels to prove anything has no cutoffs and keeps its documents.

All work on rows consists of built-in column functions.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window, functions as F

from propensity.sources.tables import materialize

_BLANKS = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"
_SYMBOLS = "[#*$%&|<>]"
_WINDOW = 5
#: Symptoms are measured in steps of 1/100, and all values from this step on count as equal.
TOP_STEP = 10_000
GOOD_WEIGHT = 10


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(row, statistics)``: each row of ``docs`` as a struct, beside counts over its whole text.

    The counts are ``n_words``, ``word_chars`` (characters inside words), ``n_symbols``, ``n_lines`` (with a word),
    ``n_dup_lines`` (those equal to an earlier line) and ``n_repeat_words`` (words inside 5-word windows that the
    text holds at least twice).  A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    out = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")).withColumn("text", text)
    out = out.select("row", "text", F.filter(F.split("text", _BLANKS), lambda w: w != "").alias("words"),
                     F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)).alias("lines"))
    out = out.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    out = out.withColumn("windows", F.when(F.size("words") > _WINDOW, F.transform(
        F.slice("hashes", F.lit(1), F.size("words") - (_WINDOW - 1)),
        lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, _WINDOW)]))))
    # Only texts in which a window recurs are sorted to find where.
    out = out.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    twice = F.filter("ordered", lambda x, i: F.coalesce(F.get("ordered", i - 1)["hash"] == x["hash"], F.lit(False))
                     | F.coalesce(F.get("ordered", i + 1)["hash"] == x["hash"], F.lit(False)))
    starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("words"), F.lit(-_WINDOW).alias("last")),
        lambda so_far, at: F.struct((so_far["words"] + F.least(F.lit(_WINDOW), at - so_far["last"])).alias("words"),
                                    at.alias("last")),
        lambda so_far: so_far["words"])
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.when(F.col("text").rlike(_SYMBOLS), F.size(F.split("text", _SYMBOLS)) - 1).otherwise(0),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    return out.select("row", F.struct(*[c.cast("long").alias(n) for n, c in counts.items()]).alias("statistics"))


def base_failed(statistics: Column) -> Column:
    """Whether a text is too short to judge (under 10 words) or mostly repetition (over a fifth of its words)."""
    return (statistics["n_words"] < 10) | (100 * statistics["n_repeat_words"] > 20 * statistics["n_words"])


def symptoms(statistics: Column) -> dict[str, Column]:
    """Each rule's symptom in whole steps; more is worse, and a text without words has none."""
    def share(part: str, whole: str) -> Column:
        ratio = F.floor(100 * statistics[part] / F.greatest(statistics[whole], F.lit(1)))
        return F.least(ratio, F.lit(TOP_STEP)).cast("int")

    return {
        "symbols": share("n_symbols", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "long_words": share("word_chars", "n_words"),
        "short_words": share("n_words", "word_chars"),
    }


def most_false_rejections(good: int, share: float, error: float) -> int:
    """The most rejected among ``good`` documents that still prove a rejection rate of at most ``share``.

    The largest ``k`` with ``P(Binomial(good, share) <= k) <= error``, or -1 if there is none.
    """
    log_term, total, k = good * math.log1p(-share), 0.0, 0
    while k <= good:
        total += math.exp(log_term)
        if total > error:
            return k - 1
        log_term += math.log((good - k) / (k + 1)) + math.log(share / (1 - share)) if k < good else 0.0
        k += 1
    return good


def certify_cutoffs(labelled: DataFrame, false_rejection: float = 0.05,
                    error: float = 0.05) -> defaultdict[str, dict[str, int]]:
    """``{stratum: {rule: cutoff}}``; a rule rejects texts whose symptom is above its cutoff.  Other strata have no cutoffs.

    ``labelled`` holds ``statistics``, ``stratum`` and ``quality`` (1 good, 0 junk); rows with another quality, and
    those that fail the base rules, are ignored.  With at least ``1 - error`` confidence, the rules
    together reject at most ``false_rejection`` of the good documents of every stratum.

    A symptom of ``TOP_STEP`` hundredths or more counts as ``TOP_STEP``: texts whose words average 100 characters or more are not
    told apart by that symptom, so a stratum rejects all of them or none.
    """
    rows = labelled.where(F.col("quality").isin(0, 1) & ~base_failed(F.col("statistics")))
    rules = symptoms(F.col("statistics"))
    cutoffs: defaultdict[str, dict[str, int]] = defaultdict(dict)
    good = materialize(rows.groupBy("stratum").agg(F.sum("quality").alias("good")), "stratum-sizes")
    share, level = false_rejection / len(rules), error / (max(good.count(), 1) * len(rules))
    # Fewer good documents than this prove nothing, so however many small strata there are, they stay in the cluster.
    least = math.floor(math.log(level) / math.log1p(-share))
    most = {r["stratum"]: most_false_rejections(r["good"], share, level) for r in good.where(F.col("good") >= least).collect()}
    if not most:
        return cutoffs
    steps = rows.where(F.col("stratum").isin(list(most))).select("stratum", "quality", F.explode(F.array(
        *[F.struct(F.lit(name).alias("rule"), step.alias("step")) for name, step in rules.items()])).alias("s"))
    tally = steps.groupBy("stratum", "s.rule", "s.step").agg(F.sum("quality").alias("good"),
                                                             F.sum(1 - F.col("quality")).alias("junk"))
    above = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    allowed = F.create_map(*[F.lit(x) for pair in most.items() for x in pair])
    gain = F.col("junk") - GOOD_WEIGHT * F.col("good")
    chosen = (tally.select("stratum", "rule", "step", F.sum("good").over(above).alias("good"),
                           F.sum("junk").over(above).alias("junk"))
              .where((F.col("good") <= allowed[F.col("stratum")]) & (gain > 0))
              .groupBy("stratum", "rule").agg(F.max_by("step", F.struct(gain, F.col("step"))).alias("step")))
    for r in chosen.collect():
        cutoffs[r["stratum"]][r["rule"]] = r["step"] - 1
    return cutoffs


def passes_rules(statistics: Column, stratum: Column, cutoffs: dict[str, dict[str, int]]) -> Column:
    """Whether a text passes the base rules and every certified cutoff of its stratum."""
    kept = ~base_failed(statistics)
    for name, step in symptoms(statistics).items():
        own = [F.lit(x) for s, rules in cutoffs.items() if name in rules for x in (s, rules[name])]
        if own:
            kept = kept & F.coalesce(step <= F.create_map(*own)[stratum], F.lit(True))
    return kept
