"""Rows to score from a caller's query, and a default input when the query returns nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def query_source(spark: SparkSession, sql: str, views: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run a caller's parameterised SQL over DataFrames named in ``{braces}``; values are bound with
    ``:name`` markers, never pasted into the text. The DataFrames are substituted for this query only,
    so the session's own views are left as they are."""
    return spark.sql(sql, args=args or {}, **views)


def fallback_source(query: DataFrame, default: DataFrame) -> DataFrame:
    """The query's rows tagged 'query' when it has any, else the default rows tagged 'default'.

    The choice is one existence probe (``isEmpty`` stops at the first row), not a count.
    """
    if query.isEmpty():
        return default.withColumn("source", F.lit("default"))
    return query.withColumn("source", F.lit("query"))
