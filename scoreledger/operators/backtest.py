"""How well a linear forecast would have done: fitted again for each group and month on what was known by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .features import all_finite
from .moments import product_names, product_sums, references, solve


def backtest(rows: DataFrame, group: str, ts: str, label: str, features: list[str], delay: int = 1) -> DataFrame:
    """Per group and month with rows: the errors of a least-squares fit on all features, made before that month.

    The fit uses the group's rows of all months but the ``delay`` months before, whose outcomes aren't known yet. One pass
    adds up products per group and month; running sums of these give every fit, so rows are read twice, however many
    months there are. Errors are NULL where the coefficients aren't unique. Rows with a NULL group or a value that is not
    finite are skipped.
    """
    columns = [*features, label]
    month = F.trunc(ts, "month").alias("month")
    usable = rows.where(F.col(group).isNotNull() & all_finite(columns)).select(group, month, *[F.col(c).cast("double").alias(c) for c in columns])
    shift = references(usable, columns)
    monthly = usable.groupBy(group, "month").agg(*product_sums(columns, shift))
    number = F.year("month") * 12 + F.month("month")
    earlier = Window.partitionBy(group).orderBy(number).rangeBetween(Window.unboundedPreceding, -delay - 1)
    fits = solve(monthly.select(group, "month", *[F.sum(s).over(earlier).alias(s) for s in product_names(len(columns))]), [group, "month"], features, shift)
    fits = fits.select(F.col(group).alias("_group"), F.col("month").alias("_month"), F.col("n_rows").alias("n_train"), "intercept", "coefficients")

    predicted = sum((F.col("coefficients")[f] * F.col(f) for f in features), F.col("intercept"))
    error = F.col(label) - predicted
    judged = usable.join(fits, (F.col(group) == F.col("_group")) & (F.col("month") == F.col("_month"))).groupBy(group, "month").agg(
        F.max("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"), F.sum(error * error).alias("sse"),
        F.when(F.min(label) < F.max(label), F.var_pop(label) * F.count(label)).alias("sst"), F.avg(F.abs(error)).alias("mae"),
    )
    return judged.select(group, "month", "n_train", "n_test", (1 - F.col("sse") / F.col("sst")).alias("r_squared"), F.sqrt(F.col("sse") / F.col("n_test")).alias("rmse"), "mae")
