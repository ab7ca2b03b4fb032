"""Training rows: de-duplication, the seeded split, feature selection and the scaling recipe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..functions.jsontext import features_json
from ..functions.keys import finite

# Hexadecimal digits by which the split counts keys: 65,536 counts.
SPLIT_DIGITS = 4

# The account features the models use, in table order.
ACCOUNT_FEATURES = ["tenure_months", "spend_monthly", "visits_weekly", "tickets_open"]

# Columns of the observations that say who, when and what came of it; clusters are formed on the rest.
NOT_CLUSTERED = ["account_key", "observed_at", "loaded_at", "segment", "spend_next", "churned", "risk_score"]


def distinct_rows(df: DataFrame, key: str = "obs_id") -> DataFrame:
    """One row per key; rows equal in the key are identical copies of one load."""
    return df.dropDuplicates([key])


def train_test_split(df: DataFrame, key: str = "obs_id", proportion: float = 0.75, seed: int = 42,
                     exact: bool = True) -> DataFrame:
    """Seeded, repeatable split: keys ordered by (md5('<seed>:<key>'), key); the first floor(p*n) train.

    The order comes from a hash of the key, so it does not depend on row order or partitioning. With
    ``exact=False`` a key trains when its hash falls below the proportion: nothing is counted first, and the
    training share is ``proportion`` only in expectation.
    """
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    if not exact:
        unit = F.conv(F.substring(_split_hash(key, seed), 1, 12), 16, 10).cast("double") / F.lit(float(16 ** 12))
        return keys.select(key, F.when(unit < F.lit(proportion), F.lit("train")).otherwise(F.lit("test")).alias("part"))
    return keys.select(key, split_part(df, key, proportion, seed).alias("part"))


def _split_hash(key: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def split_part(df: DataFrame, key: str, proportion: float, seed: int) -> Column:
    """The part of each row as an expression on its key: 'train' up to the last training key, else 'test'.

    Keys are counted by the first ``SPLIT_DIGITS`` digits of their hash. The counts show which digits the last
    training key starts with, and only the keys that start so are sorted. One row reaches the driver.
    """
    digest = _split_hash(key, seed)
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct().select(key, digest.alias("_h"))
    start = F.substring("_h", 1, SPLIT_DIGITS)
    counts = keys.groupBy(start.alias("_start")).agg(F.count(F.lit(1)).alias("_n"))
    upto = counts.select("_start", "_n", F.sum("_n").over(Window.orderBy("_start")).alias("_upto"), F.sum("_n").over(Window.partitionBy()).alias("_all"))
    n_train = F.floor(F.col("_all") * F.lit(proportion))
    edge = upto.filter((n_train > 0) & (F.col("_upto") >= n_train)).orderBy("_start").select(
        "_start", (n_train - F.col("_upto") + F.col("_n")).alias("place")
    ).first()
    if edge is None:
        return F.lit("test")
    last = keys.filter(start == edge["_start"]).orderBy("_h", key).offset(edge["place"] - 1).first()
    trains = (digest < last["_h"]) | ((digest == last["_h"]) & (F.col(key) <= F.lit(last[key])))
    return F.when(trains, F.lit("train")).otherwise(F.lit("test"))


def with_split(df: DataFrame, key: str = "obs_id", proportion: float = 0.75, seed: int = 42) -> DataFrame:
    """The distinct rows of ``df`` that have a key, with their ``part``."""
    return distinct_rows(df.filter(F.col(key).isNotNull()), key).withColumn("part", split_part(df, key, proportion, seed))


def split_counts(split: DataFrame) -> DataFrame:
    return split.agg(
        F.count_if(F.col("part") == "train").alias("n_train"), F.count_if(F.col("part") == "test").alias("n_test")
    )


def select_features(df: DataFrame, drop: list[str]) -> DataFrame:
    """All columns minus the named ones, keeping the numeric rest in table order."""
    kept = [f.name for f in df.schema.fields if f.name not in set(drop) and isinstance(f.dataType, NumericType)]
    return df.select(*[F.col(f"`{c}`") for c in kept])


def all_finite(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & finite(c)
    return cond


def scale_fit(train: DataFrame, cols: list[str]) -> DataFrame:
    """Per feature: n non-NULL, non-NaN values and their sample standard deviation (NULL when n < 2)."""
    aggs = []
    for c in cols:
        v = F.when(F.col(c).isNotNull() & ~F.isnan(c), F.col(c))
        aggs += [F.count(v).alias(f"n__{c}"), F.stddev_samp(v).alias(f"sd__{c}")]
    wide = train.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"n__{c}").alias("n"), F.col(f"sd__{c}").alias("sd")) for c in cols]
    return wide.select(F.inline(F.array(*rows)))


def scale_column(c: str, sd) -> "F.Column":
    """Divide by a stored deviation; leave the column as is when the deviation is missing, NULL or zero."""
    if sd is None or sd == 0 or sd != sd:
        return F.col(c)
    return F.col(c) / F.lit(float(sd))


def recipe_apply(df: DataFrame, scale: dict, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Divide each feature by its stored deviation; there is no centring step."""
    keep = keep or []
    return df.select(*keep, *[scale_column(c, scale.get(c)).alias(c) for c in cols])


def finite_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.filter(all_finite(cols))


def features_to_json(df: DataFrame, cols: list[str], keep: list[str] | None = None, name: str = "features") -> DataFrame:
    """One JSON object per row with every named feature; NULL, NaN and infinities become null."""
    return df.select(*(keep or []), features_json(cols).alias(name))

