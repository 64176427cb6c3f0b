"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns them with the same
columns; the last returns the packed pieces. Every stage is written as Parquet and read
back before the next one starts, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import common, decontaminate, line_dedup, packing, simhash, toxicity
from emberlake.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the severity model, fitted on the stored labels, calls toxic."""
    return toxicity.without_toxic(docs, toxicity.stored_label_model(spark, sf_dir))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document has from the later documents' texts."""
    return line_dedup.without_repeats(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, also where rows repeat both id and text."""
    kept = (simhash.near_duplicates(docs).filter("kept").groupBy("row_id", "row_hash")
            .agg(F.count(F.lit(1)).alias("rows")))
    kept = common.stage(kept, "kept-documents")
    once = common.rows_matching(docs, kept.filter("rows = 1"), "left_semi")
    repeated = kept.filter("rows > 1")
    if repeated.isEmpty():
        return once
    # The row goes into a struct, so that none of its columns can clash with the others.
    rows = common.rows_matching(docs, repeated, "left_semi").select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    return once.union(rows.dropDuplicates(["id", "hash"]).select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    overlap = decontaminate.benchmark_overlap(docs, common.read_table(spark, sf_dir, "benchmark"))
    found = overlap.filter(decontaminate.is_contaminated()).select("row_id", "row_hash").distinct()
    return common.rows_matching(docs, found, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in as few training sequences as possible."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.BYTE_TOKENIZER)) \
        .withColumnRenamed("row_id", "doc_id").drop("row_hash")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = common.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
