"""What was known at a given time: running figures of a group's facts, as of each question's own time.

Facts and questions are merged and cut into days. Days are summed up first, so a group's figures reach a question from
a small table of its earlier days and from its own day. A group that holds a large part of all rows spreads over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import account_key, finite
from ..session import stored
from .features import distinct_rows
from .ordered import total_before, with_block_context

# Amounts below this are summed exactly, as decimals, because a period's sum is the difference of two running sums.
EXACT_BELOW = 1e20


def as_known(questions: DataFrame, facts: DataFrame, group: str, at: str, latest: list[str], sums: list[str], inclusive: bool) -> DataFrame:
    """Add to each question the greatest ``latest`` and the total ``sums`` of its group's facts up to its time.

    Both tables have the columns ``group`` and ``at``; facts have the figures. Facts of the same instant count only if
    ``inclusive``. Without any fact, the greatest is NULL and a total is 0.
    """
    both = questions.withColumn("_fact", F.lit(False)).unionByName(facts.withColumn("_fact", F.lit(True)), allowMissingColumns=True)
    before = {c: total_before(c) for c in sums}
    before |= {c: lambda w, c=c: F.max(c).over(w.rowsBetween(Window.unboundedPreceding, -1)) for c in latest}
    summary = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in latest]
    placed = with_block_context(both, [group], F.to_date(at), summary, before, as_rows=True)
    # Each day begins with a row of the figures before it: its time and ``_fact`` are NULL, which sorts first.
    first = ~F.col("_fact") if inclusive else F.col("_fact")
    today = Window.partitionBy(group, "_block").orderBy(at, first).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    figures = [F.sum(c).over(today).alias(c) for c in sums] + [F.max(c).over(today).alias(c) for c in latest]
    return placed.select(*questions.columns, "_fact", *figures).where(~F.col("_fact")).drop("_fact")


def forecast_outcomes(forecasts: DataFrame, observations: DataFrame, label: str) -> DataFrame:
    """Each forecast (with row_key, started_at and numeric_prediction) beside what its account's latest observation turned out to be."""
    asked = stored(forecasts.withColumn("account", account_key("row_key")).drop("row_key"), "forecasts")
    rows = distinct_rows(observations, "obs_id")
    facts = rows.select(account_key("account_key").alias("account"), F.col("observed_at").alias("started_at"),
                        F.struct("observed_at", "obs_id", F.col(label).alias("actual")).alias("outcome"))
    found = as_known(asked, facts, "account", "started_at", ["outcome"], [], inclusive=True)
    error = F.when(finite("numeric_prediction") & finite("outcome.actual"), F.col("numeric_prediction") - F.col("outcome.actual"))
    return found.select("id", "log_id", "model_id", "version", "account", "numeric_prediction", "outcome.obs_id", "outcome.actual", error.alias("error"))


def account_history_features(observations: DataFrame, hours: int = 720, amount: str = "spend_monthly") -> DataFrame:
    """Features of each observation from what had been loaded about its account before it was made.

    n_recent and mean_spend_recent cover what was loaded within ``hours`` before; spend_change compares with the
    latest earlier observation. Later loads never change a row.
    """
    rows = stored(distinct_rows(observations, "obs_id").select(
        "obs_id", account_key("account_key").alias("account"), "observed_at", "loaded_at", F.when(finite(amount), F.col(amount)).alias("amount")), "observations")
    exact = F.abs("amount") < EXACT_BELOW
    n, total = F.col("amount").isNotNull().cast("bigint"), F.coalesce(F.when(exact, F.col("amount")).cast("decimal(33, 12)"), F.lit(0))
    huge = F.coalesce(F.when(~exact, F.col("amount")), F.lit(0.0))
    loaded = rows.select(
        "account", F.col("loaded_at").alias("at"), F.struct("observed_at", "obs_id", "amount").alias("previous"),
        F.lit(1).cast("bigint").alias("n"), n.alias("n_amounts"), total.alias("total"), huge.alias("huge"),
    )
    # An observation is taken off the totals again when it is no longer recent. Huge amounts are doubles, which are added
    # up on their own, so that their difference is zero when none is recent.
    expired = rows.select(
        "account", (F.col("loaded_at") + F.expr(f"INTERVAL {hours} HOURS")).alias("at"),
        F.lit(-1).cast("bigint").alias("n"), (-n).alias("n_amounts"), (-total).alias("total"), huge.alias("huge_expired"),
    )
    questions = rows.select("obs_id", "account", F.col("observed_at").alias("at"), F.col("amount").alias("own"))
    facts = loaded.unionByName(expired, allowMissingColumns=True)
    recent = as_known(questions, facts, "account", "at", ["previous"], ["n", "n_amounts", "total", "huge", "huge_expired"], inclusive=False)
    spent = F.col("total").cast("double") + (F.col("huge") - F.col("huge_expired"))
    return recent.select(
        "obs_id", "account", F.col("n").alias("n_recent"), F.when(F.col("n_amounts") > 0, spent / F.col("n_amounts")).alias("mean_spend_recent"),
        F.col("previous.obs_id").alias("previous_obs_id"), (F.col("own") - F.col("previous.amount")).alias("spend_change"),
    )
