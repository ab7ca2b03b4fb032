"""A training corpus from raw documents: each stage works on what the one before it kept.

Stages take and return documents (doc_id, text, lang, source, n_chars); the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreledger.llm import language, mixing, pieces, quality, shingle_join
from scoreledger.llm.tables import joined_in_place, saved, send_small_batches, without, words


def whole(docs: DataFrame) -> Column:
    """A row's own columns as one, apart from those that a stage adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in none of the languages that the corpus is labelled with."""
    send_small_batches(spark)
    found = docs.select(whole(docs), language.identify("text", language.fit(docs)).alias("found"))
    return found.where(~F.col("found.rejected")).select("document.*")


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the basic limits or the rules learned from quality labels reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    stats = saved(quality.with_statistics(docs.select("doc_id", "text", whole(docs))).drop("text"), "statistics")
    rules = quality.learn_rules(quality.labelled_statistics(stats.drop("document"), labels))
    return stats.where(~quality.base_failed() & quality.verdict(rules)).select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id.

    Rows are told apart by id and text, because ids may be null or repeat. Equal rows count as one.
    """
    send_small_batches(spark)
    marked = docs.select("doc_id", "text", whole(docs), F.xxhash64("doc_id", "text").alias("row"))
    groups = shingle_join.near_duplicates(marked, "row").select("row", "component_id").distinct()
    ids = marked.groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("times"))
    rows = saved(groups.join(ids, "row"), "rows")
    first = rows.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    others = rows.join(first, "row", "left_anti").select("row", F.lit(False).alias("first"))
    repeated = rows.join(first, "row", "left_semi").where("times > 1").select("row", F.lit(True).alias("first"))
    special = saved(others.unionByName(repeated), "not-single")
    once = without(marked, special, "row")
    return once.unionByName(joined_in_place(marked, special.where("first"), "row").dropDuplicates(["row"]).select(*once.columns)).select("document.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    size = F.size(words(F.col("text"))).cast("bigint").alias("size")
    sized = docs.select("doc_id", "source", size, mixing.text_weight("text").alias("weight"), F.struct(*docs.columns).alias("document"))
    ends = mixing.plan(saved(sized.drop("document"), "sizes"))
    taken = mixing.mix(sized, ends).select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return taken.select("document.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that entered the mix."""
    send_small_batches(spark)
    return docs.select("doc_id", "source", pieces.encode("text", pieces.read_model()).alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("mix", mix_to_targets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
