"""A training corpus from raw documents, in stages.

Each stage takes the documents that the one before it kept and the folder of
the other tables.  Every result is written as Parquet in the shared folder and
read again, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm import bpe, decontamination, line_dedup, quality, simhash
from dimloom.llm.queries import vocabulary_path
from dimloom.llm.storage import free_name, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    The classifier learns from the labelled documents of the folder, without
    the third that is held out to measure it.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~quality.held_out(F.col("doc_id")))
    model = quality.fit_on_sample(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return docs.where(quality.score(F.col("text"), model) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier one, and documents of which nothing is left."""
    lines = free_name(docs, "kept_lines")
    left = line_dedup.drop_repeated_lines(docs, kept=lines)
    kept = left.where(F.col(lines).isNull() | (F.col(lines) > 0))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents keep the one with the smallest id.

    Every row is a document of its own, also one without an id or with that of
    another row.  One without an id stays only if no other of its group has
    one; of several rows that come first alike, any one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    name = free_name(docs, "row_key")
    rows = stored(docs.withColumn(name, key), "keyed-documents")  # written, as row numbers may change when made again
    groups = simhash.near_duplicates(rows.select(name, "text"), name)
    first = groups.where(F.col(f"{name}.row") == F.col("component_id.row")).select(name)
    return rows.join(first, name, "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold too much of a benchmark."""
    name = free_name(docs, "passages")
    found = decontamination.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), name)
    return found.where(~decontamination.is_contaminated(F.col(name))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids, with whether they decode to the same text.

    Ids are written before they are decoded: in one step each task would keep
    two Python workers, both with the vocabulary.
    """
    path = vocabulary_path()
    encoded = docs.select("doc_id", "lang", "source", "text", bpe.encode(F.col("text"), path).alias("token_ids"))
    encoded = stored(encoded, "encoded-documents")
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        (bpe.decode(F.col("token_ids"), path) == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
