"""Small helpers shared by the operators: intermediate tables and word splitting."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir

# A word is a run of characters other than the ASCII space and the controls from tab to carriage return.
WORD_BREAKS = r"[\x20\x09-\x0D]+"

# Largest number of rows, of a few numbers each, that is sent to every executor.
MOST_SENT = 1_000_000
# Size of the bitmap that tells which texts have a partner: at most 1,048,576 rows of 64 bits.
BITS = 1 << 26
# Texts travel to Python workers in Arrow batches of about this size; a longer text has a batch of its own.
BATCH_BYTES = 2 << 20


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_small_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches of this session by their bytes.

    By default a batch holds 10,000 rows, up to 64 MB of text, and each running task has several copies of it, in its
    executor's buffers and in its Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def sent_if_small(table: DataFrame) -> DataFrame:
    """Mark a stored table of narrow rows for broadcasting if it has at most ``MOST_SENT`` of them."""
    return F.broadcast(table) if table.count() <= MOST_SENT else table


def _bit(key: str) -> tuple[Column, Column]:
    """Word and bit of a key in a bitmap of ``BITS`` bits."""
    place = F.pmod(F.xxhash64(F.lit("bitmap"), key), F.lit(BITS))
    return F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))


def split_by_partner(rows: DataFrame, narrow: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows that may have a partner in a narrow table with the same ``key``, and rows that surely have none.

    Rows are told apart where they lie, by a bitmap of the narrow table's keys. It has a fixed size, and is at most
    ``BITS / 64`` rows when it is sent to every executor. A row without a partner passes for one with a chance of about
    n / BITS, for n keys.
    """
    word, bit = _bit(key)
    bits = F.broadcast(narrow.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits")))
    marked = rows.join(bits, word == F.col("_word"), "left")
    found = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(found).select(*rows.columns), marked.where(~found).select(*rows.columns)


def joined_in_place(rows: DataFrame, narrow: DataFrame, key: str) -> DataFrame:
    """Inner join of rows with long texts and a stored, narrow table. Texts without a partner are not shuffled."""
    return split_by_partner(rows, narrow, key)[0].join(narrow, key)


def without(rows: DataFrame, narrow: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not in a stored, narrow table. Only texts that may be in it are shuffled."""
    maybe, kept = split_by_partner(rows, narrow, key)
    return kept.unionByName(maybe.join(narrow.select(key), key, "left_anti"))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), lambda w: w != "")


def in_parts(batches: Iterator[pd.Series], rows: int = 256) -> Iterator[pd.Series]:
    """Hand Arrow batches on in small parts, so that a task holds few results at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]
