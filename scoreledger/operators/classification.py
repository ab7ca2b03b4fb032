"""Binary classification metrics of a score against a label, per group and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordered import total_before, with_block_context

# Bands of scores between 0 and 1; scores outside have further bands of the same width.
SCORE_BANDS = 4096


def classification_metrics(df: DataFrame, group: str, score: str, label: str, threshold: float = 0.5,
                           overall: str = "all") -> DataFrame:
    """n, accuracy, false negative rate and AUC (ties count one half) per group plus one overall row.

    Rows collapse to counts per (group, distinct score) in one partial aggregation; AUC then needs only
    a running count of negatives below each score inside each group. It is made up of the negatives in lower
    bands of scores and those below within the band, so scores of full precision do not meet in one task.
    """
    rows = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    pos = F.col(label) == 1
    pred = F.col(score) >= F.lit(threshold)
    counts = rows.groupBy(group, score).agg(
        F.count_if(pos).alias("p"),
        F.count_if(~pos).alias("q"),
        F.count_if(pred == pos).alias("hit"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(pos & pred).alias("tp"),
    )
    everyone = counts.groupBy(score).agg(*[F.sum(c).alias(c) for c in ["p", "q", "hit", "fn", "tp"]]).select(
        F.lit(overall).alias(group), score, "p", "q", "hit", "fn", "tp"
    )
    value = F.col(score).cast("double")
    band = F.when(F.isnan(value), F.lit(2**63 - 1)).otherwise(F.floor(value * SCORE_BANDS))  # NaN sorts last
    banded = with_block_context(counts.unionByName(everyone), [group], band, [F.sum("q").alias("_q")], {"q_before": total_before("_q")})
    below = Window.partitionBy(group, "_block").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = banded.withColumn("q_below", F.col("q_before") + F.coalesce(F.sum("q").over(below), F.lit(0)))
    g = ranked.groupBy(group).agg(
        F.sum(F.col("p") + F.col("q")).alias("n"),
        F.sum("hit").alias("hit"),
        F.sum("fn").alias("fn"),
        F.sum("tp").alias("tp"),
        F.sum("p").alias("P"),
        F.sum("q").alias("Q"),
        F.sum(F.col("p") * (F.col("q_below") + F.col("q") * 0.5)).alias("wins"),
    )
    return g.select(
        F.col(group).alias("segment"),
        F.col("n").cast("bigint"),
        F.try_divide(F.col("hit").cast("double"), F.col("n").cast("double")).alias("accuracy"),
        F.try_divide(F.col("fn").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("fnr"),
        F.try_divide(F.col("wins").cast("double"), (F.col("P") * F.col("Q")).cast("double")).alias("auc"),
    )
