"""Each text operator applied to a folder of tables.

The folder holds ``documents`` (doc_id, text, ...), ``benchmark`` (item_id,
text), ``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding) and
``pages`` (page_id, url, html), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm import (
    bpe, decontamination, html_text, line_dedup, quality, ranked_search, secrets, simhash, suffixes, token_files, topk, warc,
)

#: Vocabulary file, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"
#: Every so many-th vector is a query of the nearest-vector search.
QUERY_STEP = 50
NEAREST = 5
#: Documents listed for each benchmark item.
RANKED = 20
#: Token id after the last one of each document in token files.
END_OF_DOCUMENT = 0
#: Embedding components are whole multiples of one in so many.
STEPS_PER_UNIT = 256


def vocabulary_path() -> str:
    """The vocabulary file of the configured tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words, hit words and benchmark items found in each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, folder, "benchmark"), "found").select("doc_id", "found")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit",
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("found")).alias("contaminated"),
        "found.spans",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    embedding = F.col("embedding").cast("array<double>")
    vectors = _table(spark, folder, "embeddings").where(topk.is_finite(embedding)).select(
        F.col("vec_id").alias("id"), F.transform(embedding, lambda x: F.floor(x * STEPS_PER_UNIT)).alias("vector")
    )
    found = topk.top_k(vectors.where(F.col("id") % QUERY_STEP == 0), vectors, NEAREST)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that stand elsewhere too."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return suffixes.drop_repeated_passages(docs).select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's token ids and decoded text."""
    path = vocabulary_path()
    docs = _table(spark, folder, "documents")
    encoded = docs.select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that nearly repeat an earlier one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to archives and read back, one row per record."""
    records = warc.read_archives(warc.archive_pages(_table(spark, folder, "pages")))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages")
    texts = pages.select("page_id", "url", html_text.main_text(F.col("html"), html_text.fit_on_sample(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[_count_of(kind) for kind in ("assign", "access", "hex")],
        F.sha2(secrets.listed(F.col("known")), 256).alias("base_sha256"),
        secrets.listed(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )


def _count_of(kind: str):
    return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.fit_on_sample(docs, labels.where(~quality.held_out(F.col("doc_id"))))
    scored = docs.select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_in_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum, as read back from token files."""
    path = vocabulary_path()
    docs = _table(spark, folder, "documents")
    encode = partial(bpe.encode_texts, path, cache_bytes=160 << 20)
    # All ids of this vocabulary fit in two bytes.
    files = token_files.write_token_files(docs, encode, END_OF_DOCUMENT, id_bytes=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    docs, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    index = ranked_search.build_index(docs)
    found = ranked_search.search(index, items.select(F.col("item_id").alias("query_id"), "text"), RANKED)
    return found.select(F.col("query_id").alias("item_id"), "rank", "doc_id", "score")
