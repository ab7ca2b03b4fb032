"""Quality rules: text statistics and a decision list learned from labelled documents.

The list is learned by sequential covering. A rule is a conjunction of thresholds on text statistics, grown
one condition at a time on two thirds of the labelled rows and pruned on the rest; documents it covers are
set aside and the next rule is learned from what is left. The result is an ordered Spark conditional
expression that people can read. Every count behind it is one Spark aggregation over all labelled rows; only
counts per statistic and threshold reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import saved, words

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3
MIN_WORDS = 50
CUTS = 16


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add counts over the whole text, all zero for a null text.

    n_words and word_chars (code points in words); n_symbols; n_dup_lines (lines with a word that equal an
    earlier line); n_repeat_words (words inside 3-word windows that occur at least twice, the first time
    included); n_upper (upper-case letters) and n_exclaims. Columns that have these names already are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    df = df.withColumn("_statistics_words", words(F.col(text)))
    # Hashes of all windows with their starts, sorted: equal windows become neighbours.
    hashed = F.transform(
        F.sequence(F.lit(0), F.size("_statistics_words") - WINDOW),
        lambda i: F.struct(F.xxhash64(*[F.get("_statistics_words", i + k) for k in range(WINDOW)]).alias("h"), i.alias("at")),
    )
    df = df.withColumn("_statistics_sorted", F.when(F.size("_statistics_words") >= WINDOW, F.sort_array(hashed)).otherwise(F.array().cast("array<struct<h:bigint,at:int>>")))
    same = lambda i, j: F.get("_statistics_sorted", i)["h"].eqNullSafe(F.get("_statistics_sorted", j)["h"])
    repeated = F.filter("_statistics_sorted", lambda x, i: same(i, i - 1) | same(i, i + 1))
    df = df.withColumn("_statistics_starts", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    # Each repeated window adds its words up to the start of the next one.
    covered = F.aggregate(
        F.transform("_statistics_starts", lambda s, i: F.least(F.coalesce(F.get("_statistics_starts", i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("bigint"), lambda a, x: a + x,
    )
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        df.withColumn("n_words", F.size("_statistics_words").cast("bigint"))
        .withColumn("word_chars", F.length(F.array_join("_statistics_words", "")).cast("bigint"))
        .withColumn("n_symbols", (F.length(t) - F.length(F.regexp_replace(t, SYMBOLS, ""))).cast("bigint"))
        .withColumn("_statistics_lines", lines)
        .withColumn("n_dup_lines", (F.size("_statistics_lines") - F.size(F.array_distinct("_statistics_lines"))).cast("bigint"))
        .withColumn("n_repeat_words", covered)
        .withColumn("n_upper", F.length(F.regexp_replace(t, r"[^\p{Lu}]+", "")).cast("bigint"))
        .withColumn("n_exclaims", (F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit("")))).cast("bigint"))
        .drop("_statistics_words", "_statistics_sorted", "_statistics_starts", "_statistics_lines")
    )


def base_failed() -> Column:
    """True for texts under 50 words or with more than half of their words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))


def features() -> dict[str, Column]:
    """What the rules may test: shares and means, so that they do not depend on a text's length."""
    return {
        "symbol_share": _share("n_symbols", "word_chars"),
        "exclaim_share": _share("n_exclaims", "word_chars"),
        "upper_share": _share("n_upper", "word_chars"),
        "mean_word_chars": _share("word_chars", "n_words"),
        "repeat_share": _share("n_repeat_words", "n_words"),
        "dup_line_share": _share("n_dup_lines", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one expression: false at the first rule that holds, true if none does."""
    out = F.lit(True)
    for rule in reversed(rules):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        out = F.when(holds, F.lit(False)).otherwise(out)
    return out


def learn_rules(labelled: DataFrame, bad: str = "bad", key: str = "doc_id", most_rules: int = 8, most_conditions: int = 3, precision: float = 0.95) -> list[Rule]:
    """Learn rules for bad documents from rows with text statistics and a 0/1 column ``bad``.

    A rule is kept if at least ``precision`` of the documents it covers among the held-out third are bad.
    Learning stops at the first rule that is not, or when no bad documents remain. No labels: no rules.
    """
    names = list(features())
    rows = labelled.where(F.col(bad).isNotNull()).select(
        F.col(bad).cast("int").alias("bad"), (F.pmod(F.xxhash64(F.lit("prune"), key), F.lit(3)) == 0).alias("prune"), *[c.alias(n) for n, c in features().items()]
    )
    rows = saved(rows, "labelled-statistics")
    points = [i / CUTS for i in range(1, CUTS)]
    found = rows.groupBy("bad").agg(*[F.percentile_approx(n, points, 10_000).alias(n) for n in names]).collect()
    # Thresholds are quantiles of good and of bad documents.
    cuts = {n: sorted({float(v) for r in found for v in (r[n] or [])}) for n in names}

    def bin_of(name: str) -> Column:
        """How many thresholds the value exceeds."""
        return F.size(F.filter(F.array(*[F.lit(v) for v in cuts[name]]).cast("array<double>"), lambda c: c < F.col(name)))

    binned = saved(rows.select("bad", "prune", F.array(*[bin_of(n) for n in names]).alias("bins")), "binned-statistics")

    def holds(rule) -> Column:
        out = F.lit(True)
        for f, above, cut in rule:
            out = out & (F.col("bins")[f] > cut if above else F.col("bins")[f] <= cut)
        return out

    def counts(left: Column, rule) -> dict:
        """Good and bad rows per statistic and bin among the rows that a rule covers."""
        cells = binned.where(left & holds(rule)).select("prune", "bad", F.posexplode("bins").alias("f", "bin"))
        out = {}
        for r in cells.groupBy("prune", "f", "bin").agg(F.sum("bad").alias("b"), F.count(F.lit(1)).alias("n")).collect():
            out.setdefault((r["prune"], r["f"]), {})[r["bin"]] = (r["b"], r["n"] - r["b"])
        return out

    def total(cells: dict) -> tuple[int, int]:
        return sum(b for b, _ in cells.values()), sum(g for _, g in cells.values())

    rules, left = [], F.lit(True)
    while len(rules) < most_rules:
        rule: list[tuple[int, bool, int]] = []
        seen = [counts(left, rule)]
        b0, g0 = total(seen[0].get((False, 0), {}))
        if not b0:
            break
        while g0 and len(rule) < most_conditions:
            best = (0.0, None)
            for f, n in enumerate(names):
                cells = seen[-1].get((False, f), {})
                for cut in range(len(cuts[n])):
                    low = total({k: v for k, v in cells.items() if k <= cut})
                    for above, (b, g) in ((False, low), (True, (b0 - low[0], g0 - low[1]))):
                        if b:
                            gain = b * (math.log2(b / (b + g)) - math.log2(b0 / (b0 + g0)))
                            best = max(best, (gain, (f, above, cut)), key=lambda x: x[0])
            if best[1] is None or best[0] <= 1e-9:
                break
            rule.append(best[1])
            seen.append(counts(left, rule))
            b0, g0 = total(seen[-1].get((False, 0), {}))
        # Prune: keep the shortest prefix of conditions that does best on the held-out rows.
        scores = []
        for k in range(1, len(rule) + 1):
            b, g = total(seen[k].get((True, 0), {}))
            scores.append(((b - g) / (b + g) if b + g else -1.0, -k, b, g))
        if not scores:
            break
        _, k, b, g = max(scores)
        if b < precision * (b + g) or not b:
            break
        rule = rule[:-k]
        rules.append(tuple(Condition(names[f], above, cuts[names[f]][cut]) for f, above, cut in rule))
        left = left & ~holds(rule)
    return rules


def labelled_statistics(stats: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Statistics of the documents that have a quality label, with ``bad`` = 1 for quality 0."""
    marks = labels.where(F.col("quality").isNotNull()).groupBy(F.col(key).alias("labelled")).agg((1 - F.max("quality")).alias("bad"))
    return stats.join(marks, stats[key] == F.col("labelled")).drop("labelled")
