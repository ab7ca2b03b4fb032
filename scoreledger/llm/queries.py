"""Ready-made reports: each reads the tables it needs from a folder and applies one operator to all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from . import fill_middle, language, main_text, mixing, neighbours, pieces, quality, sharding, shingle_join, token_counts, vectors
from .tables import saved, words


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Put every document into one of 16 shards of nearly equal bytes."""
    docs = sharding.document_sizes(table(spark, folder, "documents"))
    slotted = sharding.with_slot(docs, "doc_id", "text_crc32")
    placed = sharding.place_slots(sharding.slot_sizes(slotted, "size"), shards)
    slot_map = sharding.store_map(placed, fresh_dir(spark, "slot-map"), version=1)
    return sharding.assign(slotted, slot_map, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of rules learned from the quality labels."""
    stats = saved(quality.with_statistics(table(spark, folder, "documents").select("doc_id", "text")).drop("text"), "statistics")
    rules = quality.learn_rules(quality.labelled_statistics(stats, table(spark, folder, "labels")))
    failed = quality.base_failed()
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality.verdict(rules)).alias("kept"),
    )


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return shingle_join.near_duplicates(table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix in which sources meet their target weights."""
    sized = table(spark, folder, "documents").select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size"))
    weighed = saved(mixing.quality_weights(sized, table(spark, folder, "labels")), "sizes")
    return mixing.mix(weighed).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a model that has not seen the quarter of them marked held_out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected")


def join_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document encoded to pieces and decoded again."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", pieces.round_trip("text", pieces.read_model()).alias("t")).select("doc_id", "t.*")


def count_tokens(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    docs = table(spark, folder, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), token_counts.token_count("text", token_counts.read_tokenizer()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", main_text.extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def cut_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the sample and of the text rebuilt from it."""
    made = fill_middle.fill_in_middle(table(spark, folder, "documents"))
    restored = fill_middle.restore(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    every = table(spark, folder, "embeddings")
    return neighbours.nearest_vectors(every, every.where(F.col("vec_id") % 20 == 0))
