"""Data checks. Each returns the violating rows; an empty result means the check passed.

Writers run the checks their table declares and refuse a batch that has violations.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsontext import is_strict_json
from .ordered import with_block_context

# Width of the ranges of arrival numbers that check_history compares in one task.
ARRIVAL_BLOCK = 65_536


def check_json(df: DataFrame, table: str, row_id: str, cols: list[str]) -> DataFrame:
    """Values that are not NULL or one strict JSON object or array, one row per failing value.

    The table is scanned once: each row becomes one candidate per checked column.
    """
    cands = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                               is_strict_json(c).alias("ok")) for c in cols])
    return (
        df.select(F.col(row_id).alias("row_id"), F.inline(cands))
        .filter(~F.col("ok"))
        .select(F.lit(table).alias("table_name"), "column_name", "row_id", "value")
    )


def check_unique(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values occurring more than once, with their number of rows."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "copies")
    )


def check_foreign_key(child: DataFrame, child_name: str, row_id: str, ref: str, parent: DataFrame,
                      parent_key: str) -> DataFrame:
    """Non-NULL references without a parent row."""
    keys = parent.select(F.col(parent_key).alias(ref)).filter(F.col(ref).isNotNull())
    return (
        child.filter(F.col(ref).isNotNull())
        .join(keys, ref, "left_anti")
        .select(F.lit(child_name).alias("child"), F.col(row_id).alias("row_id"), F.col(ref).alias("missing_value"))
    )


def check_columns(df: DataFrame, table: str, row_id: str, declared: list[tuple]) -> DataFrame:
    """Required columns that are NULL and text wider than declared.

    ``declared`` holds (column, required, max_length, rtrim_before_measuring) entries; lengths count
    characters and nothing is truncated.
    """
    cands = []
    for col, required, width, rtrim in declared:
        text = F.rtrim(F.col(col)) if rtrim else F.col(col)
        length = F.char_length(text.cast("string")) if width is not None else F.lit(None).cast("int")
        problem = F.lit(None).cast("string")
        if width is not None:
            problem = F.when(length > width, F.lit("too_long"))
        if required:
            problem = F.when(F.col(col).isNull(), F.lit("null")).otherwise(problem)
        cands.append(F.struct(F.lit(col).alias("column_name"), problem.alias("problem"),
                              F.when(F.col(col).isNotNull(), length).cast("int").alias("length")))
    return (
        df.select(F.col(row_id).alias("row_id"), F.inline(F.array(*cands)))
        .filter(F.col("problem").isNotNull())
        .select(F.lit(table).alias("table_name"), "column_name", "row_id", "problem", "length")
    )


def check_history(valid_pubs_with_ids: DataFrame) -> DataFrame:
    """Publications stamped earlier than a publication of the same model that arrived before them.

    A task looks at ``ARRIVAL_BLOCK`` arrivals; earlier ones count by the latest stamp of their block.
    """
    earlier_rows = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    blocks = with_block_context(
        valid_pubs_with_ids.select("id", "pub_id", "published_at"), ["id"], F.expr(f"pub_id div {ARRIVAL_BLOCK}"),
        [F.max("published_at").alias("_latest")], {"_before": lambda w: F.max("_latest").over(earlier_rows(w))},
    )
    inside = F.max("published_at").over(earlier_rows(Window.partitionBy("id", "_block").orderBy("pub_id")))
    return blocks.select("id", "pub_id", "published_at", F.greatest(inside, "_before").alias("latest_before")).filter(
        F.col("published_at") < F.col("latest_before")
    )


# ---------------------------------------------------------------- declared column rules

RULE_KINDS = ("not_null", "max_length", "json", "in_set", "like", "range", "equals", "not_equals")


def rule_violation(kind: str, column: str, argument: str | None) -> Column:
    """TRUE where a value breaks one declared rule (see ``check_values`` for the meanings)."""
    c = F.col(f"`{column}`")
    text = c.cast("string")
    if kind == "not_null":
        return c.isNull()
    if kind == "max_length":
        return F.coalesce(F.char_length(text) > F.lit(int(argument)), F.lit(False))
    if kind == "json":
        return ~is_strict_json(text)
    if kind == "in_set":
        allowed = [str(v) for v in json.loads(argument)]
        return F.coalesce(~text.isin(*allowed), F.lit(True))
    if kind == "like":
        return F.coalesce(~text.like(argument), F.lit(False))
    if kind == "range":
        lo, hi = json.loads(argument)
        v = c.cast("double")
        return F.coalesce(F.isnan(v) | (v < F.lit(float(lo))) | (v > F.lit(float(hi))), F.lit(False))
    if kind == "equals":
        return ~text.eqNullSafe(F.lit(argument))
    if kind == "not_equals":
        return text.eqNullSafe(F.lit(argument))
    raise ValueError(f"unknown rule kind: {kind}")


def rule_status(rules: list[dict], tables: dict[str, DataFrame]) -> list[dict]:
    """Each rule with ``runnable``: False when its table or column does not exist."""
    out = []
    for r in rules:
        df = tables.get(r["target_table"])
        ok = df is not None and r["target_column"] in df.columns and r["rule_kind"] in RULE_KINDS
        out.append({**r, "runnable": ok})
    return out


def check_values(rules: list[dict], tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Every (rule, row) violation: rule_id, row_id (the table's first column) and the value as text.

    ``rules`` is the small declared rule set (collected once); each table is scanned once for all of
    its rules. Rules naming a missing table or column return nothing. Identical rows count once.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    by_table: dict[str, list[dict]] = {}
    for r in rule_status(rules, tables):
        if r["runnable"]:
            by_table.setdefault(r["target_table"], []).append(r)
    for table, trs in sorted(by_table.items()):
        df = tables[table]
        cands = F.array(*[
            F.struct(
                F.lit(int(r["rule_id"])).cast("bigint").alias("rule_id"),
                rule_violation(r["rule_kind"], r["target_column"], r["argument"]).alias("bad"),
                F.col(f"`{r['target_column']}`").cast("string").alias("value"),
            )
            for r in trs
        ])
        parts.append(
            df.select(F.col(keys[table]).cast("bigint").alias("row_id"), F.inline(cands))
            .filter(F.col("bad"))
            .select("rule_id", "row_id", "value")
        )
    if not parts:
        return spark.createDataFrame([], "rule_id BIGINT, row_id BIGINT, value STRING")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def check_summary(rules: list[dict], tables: dict[str, DataFrame], violations: DataFrame) -> DataFrame:
    """Per suite and overall (suite NULL): checks, succeeded, failed, errored and violations."""
    spark = violations.sparkSession
    status = spark.createDataFrame(
        [(int(r["rule_id"]), r["suite"], bool(r["runnable"])) for r in rule_status(rules, tables)],
        "rule_id BIGINT, suite STRING, runnable BOOLEAN",
    )
    counts = violations.groupBy("rule_id").agg(F.count(F.lit(1)).alias("v"))
    per_rule = status.join(counts, "rule_id", "left").select(
        "suite", "runnable", F.coalesce("v", F.lit(0)).alias("v")
    )
    return per_rule.rollup("suite").agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.count_if(F.col("runnable") & (F.col("v") == 0)).alias("n_succeeded"),
        F.count_if(F.col("runnable") & (F.col("v") > 0)).alias("n_failed"),
        F.count_if(~F.col("runnable")).alias("n_errored"),
        F.sum("v").cast("bigint").alias("n_violations"),
    ).select("suite", "n_checks", "n_succeeded", "n_failed", "n_errored", "n_violations")


def table_diff(expected: DataFrame, actual: DataFrame, cols: list[str]) -> DataFrame:
    """Multiset comparison with NULLs equal: min(L, R) rows '=', the surplus '<' (missing) or '>'.

    One shuffle: both sides are tagged, counted per distinct row and expanded back.
    """
    e = expected.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
    a = actual.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    counts = e.unionByName(a).groupBy(*cols).agg(F.sum("_l").alias("L"), F.sum("_r").alias("R"))
    reps = F.array(
        F.struct(F.lit("=").alias("status"), F.least("L", "R").alias("k")),
        F.struct(F.lit("<").alias("status"), F.greatest(F.col("L") - F.col("R"), F.lit(0)).alias("k")),
        F.struct(F.lit(">").alias("status"), F.greatest(F.col("R") - F.col("L"), F.lit(0)).alias("k")),
    )
    expanded = counts.select(*cols, F.inline(reps)).filter(F.col("k") > 0)
    return expanded.select(F.explode(F.array_repeat(F.col("status"), F.col("k").cast("int"))).alias("status"), *cols)


def observation_duplicates(df: DataFrame, key: str = "obs_id") -> DataFrame:
    """Keys loaded more than once, and whether all copies agree (NULL = NULL, NaN = NaN)."""
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy(key)
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("_v"))
        .filter(F.col("copies") > 1)
        .select(key, "copies", (F.col("_v") == 1).alias("identical"))
    )
