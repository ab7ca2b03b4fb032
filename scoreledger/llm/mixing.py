"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a word target. Whole passes over the source come first; the rest of the target is a
weighted sample in the manner of Efraimidis and Spirakis: every document draws an exponential key divided
by its quality weight, and documents are taken in key order until their words reach the target.

No source is sorted as a whole. Keys fall into bins by their logarithm, the words per bin are summed first, and only
the one bin in which the target is reached is sorted row by row. Weights only move the logarithms, so no bin gets more than
0.03 % of the documents of one weight, whatever it is. What comes out is one row per source with the
last key to take, so each document is decided on where it lies, and no document is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved, sent_if_small

SHARES = (5, 2, 1)
MOST_PASSES = 3
BINS_PER_DOUBLING = 1024
AFTER_ALL_BINS = 2**30
# Characters that prose has few of.
MARKS = "0123456789#*$%&|<>{}[]=_\\/"


def source_targets(sizes: DataFrame, source: str = "source", shares=SHARES, most_passes: int = MOST_PASSES) -> DataFrame:
    """Word target of each source: source_size, target and the number of whole passes.

    Sources in code point order (null last) weigh ``shares``, repeated. They share the words of all sources by
    weight, but none gets more than ``most_passes`` times its own words; the surplus goes to the others by
    weight. Works on one row per source.
    """
    totals = sizes.groupBy(source).agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    weighed = totals.withColumn("share", F.element_at(F.array(*[F.lit(float(s)) for s in shares]), F.pmod(place, F.lit(len(shares))) + 1))
    weighed = weighed.withColumn("most", (F.col("source_size") * most_passes).cast("double"))
    # Sources reach their limit in order of limit per weight. `level` is the words per unit of weight if all
    # sources before this one are at their limit; the first source that stays below its own limit settles it.
    order = Window.orderBy(F.col("most") / F.col("share"), F.col(source).asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = weighed.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("share").over(rest),
    )
    settled = F.min(F.when(F.col("level") * F.col("share") <= F.col("most") * (1 + 1e-12), F.struct(F.col("most") / F.col("share"), "level"))).over(everything)
    target = F.least("most", settled["level"] * F.col("share"))
    passes = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    return levels.withColumn("target", target).withColumn("passes", passes.cast("bigint")).select(source, "source_size", "target", "passes")


def _draw(key: str, weight: str, seed: int) -> Column:
    """An exponential key divided by the weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, "size"), 12).cast("double") + 0.5) / float(2**52)
    return -F.log(uniform) / F.coalesce(F.col(weight), F.lit(1.0))


def _bin(draw: str) -> Column:
    return F.floor(F.log2(draw) * BINS_PER_DOUBLING).cast("int")


def plan(sizes: DataFrame, key: str = "doc_id", source: str = "source", weight: str = "weight", seed: int = 7) -> DataFrame:
    """One row per source: its target, the whole passes over it, and where the sample after them ends.

    The sample takes the bins before ``cut_bin``, and of that bin the documents up to ``last`` (draw and key).
    """
    drawn = sizes.select(F.col(source).alias("of"), F.col(key).alias("key"), "size", _draw(key, weight, seed).alias("draw")).withColumn("bin", _bin("draw"))
    targets = saved(source_targets(sizes, source).withColumnRenamed(source, "of").withColumn("still", F.col("target") - F.col("passes") * F.col("source_size")), "targets")
    reached = (
        drawn.groupBy("of", "bin").agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(Window.partitionBy("of").orderBy("bin")))
        .join(targets.select(F.col("of").alias("t"), "still"), F.col("of").eqNullSafe(F.col("t")))
        .where(F.col("upto") > F.col("still"))
        .groupBy("of", "still")
        .agg(F.min(F.struct("bin", (F.col("upto") - F.col("words")).alias("before"))).alias("cut"))
        .select(F.col("of").alias("t"), "still", F.col("cut.bin").alias("cut_bin"), "cut.before")
    )
    reached = saved(reached, "cut-bins")
    # The document that crosses the target is taken if that brings the sum nearer to it.
    edge = drawn.join(sent_if_small(reached), F.col("of").eqNullSafe(F.col("t")) & (F.col("bin") == F.col("cut_bin")))
    edge = edge.groupBy("of", "still", "before", "draw", "key").agg(F.sum("size").alias("size"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("draw", "key"))
    last = edge.withColumn("upto", upto).where(F.col("upto") - F.col("size") / 2 <= F.col("still")).groupBy(F.col("of").alias("l")).agg(F.max(F.struct("draw", "key")).alias("last"))
    return (
        targets.join(reached.drop("still"), F.col("of").eqNullSafe(F.col("t")), "left")
        .join(last, F.col("of").eqNullSafe(F.col("l")), "left")
        .select("of", "source_size", "target", "passes", F.coalesce("cut_bin", F.lit(AFTER_ALL_BINS)).alias("cut_bin"), "last")
    )


def mix(sizes: DataFrame, ends: DataFrame | None = None, key: str = "doc_id", source: str = "source", weight: str = "weight", seed: int = 7) -> DataFrame:
    """Decide how often each document enters the mix.

    ``sizes`` has the key, the source, ``size`` in words and a positive quality weight (null counts as 1); other
    columns, such as the text, are passed through. ``ends`` is the ``plan`` for them, made here if missing. Adds source_size, target, ``copies`` and ``taken`` (words,
    repeats counted). The draw depends only on the key, the size and ``seed``, so reruns agree; rows that agree
    in key, size and source are taken together.
    """
    planned = sizes.withColumn("_draw", _draw(key, weight, seed)).withColumn("_bin", _bin("_draw"))
    ends = sent_if_small(saved((plan(sizes, key, source, weight, seed) if ends is None else ends).select(F.struct("*").alias("_plan")), "mix-plan"))
    planned = planned.join(ends, F.col(source).eqNullSafe(F.col("_plan.of")))
    upto_last = F.coalesce(F.struct(F.col("_draw").alias("draw"), F.col(key).alias("key")) <= F.col("_plan.last"), F.lit(False))
    once = (F.col("_bin") < F.col("_plan.cut_bin")) | ((F.col("_bin") == F.col("_plan.cut_bin")) & upto_last)
    return (
        planned.withColumn("source_size", F.col("_plan.source_size"))
        .withColumn("target", F.col("_plan.target"))
        .withColumn("copies", F.least(F.col("_plan.passes") + once.cast("int"), F.lit(MOST_PASSES)).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("_draw", "_bin", "_plan")
    )


def text_weight(text: str) -> Column:
    """Quality weight of a text by itself, from 1 for plain prose down to 0.2 for one with a fifth of digits,
    symbols and brackets or more. A null or empty text weighs 1."""
    t = F.col(text)
    marks = (F.length(t) - F.length(F.translate(t, MARKS, ""))) / F.nullif(F.length(t), F.lit(0))
    return F.greatest(1 - 4 * F.coalesce(marks, F.lit(0.0)), F.lit(0.2))


def quality_weights(sizes: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``weight`` from quality labels: good documents draw twice as early as unlabelled ones, bad ones
    half as early. A document with several labels gets its best one."""
    best = labels.groupBy(F.col(key).alias("labelled")).agg(F.max("quality").alias("quality"))
    weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)
    return sizes.join(best, sizes[key] == F.col("labelled"), "left").withColumn("weight", weight).drop("labelled", "quality")
