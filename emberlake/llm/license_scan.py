"""Licence mentions and notices found by diagonal voting.

Every rolling word k-gram of a document is joined by hash to its positions in a small
set of licence texts. A hit votes for the diagonal "document position minus template
position", which is where the template would start. Neighbouring diagonals of one
template are merged, so a notice with a word added or left out is still one span, and a
span counts when enough of the template's words are confirmed in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.llm import common
from emberlake.session import literal_rows

# Phrases that name a licence: all words, one after the other.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

# Opening words of well-known notices, which may be quoted with small changes.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in "
               "compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("reserved", "all rights reserved"),
]

GRAM_SIZES = (2, 3, 5)
DRIFT_WORDS = 3
MIN_SHARE = 0.8


def _templates(spark: SparkSession) -> DataFrame:
    """One row per gram of each template: ``mark, template, label, base, at, size, length, gram``.

    A template uses the largest gram size that fits in it.
    """
    rows = [(i, label, i < len(PHRASES), text) for i, (label, text) in enumerate(PHRASES + NOTICES)]
    words = (literal_rows(spark, rows, "template int, label string, base boolean, text string")
             .withColumn("words", F.split("text", " ")).withColumn("length", F.size("words")))
    size = F.lit(GRAM_SIZES[0])
    for k in GRAM_SIZES[1:]:
        size = F.when(F.col("length") >= k, k).otherwise(size)
    grams = (words.withColumn("size", size)
             .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size"))))
             .withColumn("gram", F.slice("words", F.col("at") + 1, F.col("size"))))
    mark = F.lit(None).cast("long")
    for k in GRAM_SIZES:
        mark = F.when(F.col("size") == k, _mark(k, [F.xxhash64(F.get("gram", F.lit(j))) for j in range(k)])).otherwise(mark)
    return grams.select(mark.alias("mark"), "template", "label", "base", F.col("at").alias("template_at"), "size",
                        "length", "gram")


def _mark(size: int, hashes: list):
    return F.xxhash64(F.lit(size), *hashes)


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places where a document names or quotes a licence.

    Columns: ``row_id, row_hash, label, base, first, last, share``: word positions from
    0, both inclusive, and the share of the template's words confirmed there. ``base``
    spans are the phrases, found only whole. Null and empty texts have none; rows that
    repeat both id and text are one document.
    """
    words = common.keyed_texts(docs, id_col, text_col).select(
        "row_id", "row_hash", common.word_array(F.col("text")).alias("words"))
    placed = (words.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
              .select("row_id", "row_hash", "words", "hashes", F.posexplode_outer("hashes").alias("at", "own"))
              .filter(F.col("own").isNotNull()))
    marks = F.array(*[_mark(k, [F.col("own"), *[F.get("hashes", F.col("at") + j) for j in range(1, k)]])
                      for k in GRAM_SIZES])
    # The templates are the constants above, a few hundred grams.
    votes = (placed.select("row_id", "row_hash", "words", "at", F.explode_outer(marks).alias("mark"))
             .join(F.broadcast(_templates(docs.sparkSession)), "mark")
             .filter(F.slice("words", F.col("at") + 1, F.col("size")) == F.col("gram")))
    template = ["row_id", "row_hash", "template", "label", "base", "length", "size"]
    diagonals = (votes.groupBy(*template, (F.col("at") - F.col("template_at")).alias("diagonal"))
                 .agg(F.collect_set("template_at").alias("confirmed")))
    per_template = Window.partitionBy("row_id", "row_hash", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(per_template)
    merged = (diagonals
              .withColumn("new", F.when(F.col("base") | apart.isNull() | (apart > DRIFT_WORDS), 1).otherwise(0))
              .withColumn("span", F.sum("new").over(per_template))
              .groupBy(*template, "span")
              .agg(F.flatten(F.collect_list("confirmed")).alias("confirmed"),
                   F.min(F.col("diagonal") + F.array_min("confirmed")).alias("first"),
                   F.max(F.col("diagonal") + F.array_max("confirmed") + F.col("size") - 1).alias("last")))
    matched = F.size(F.array_distinct(F.flatten(F.transform(
        "confirmed", lambda at: F.sequence(at, at + F.col("size") - 1)))))
    return (merged.withColumn("share", matched / F.col("length"))
            .filter(F.col("share") >= F.when(F.col("base"), 1.0).otherwise(MIN_SHARE))
            .select("row_id", "row_hash", "label", "base", "first", "last", "share"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with the licences it names or quotes."""
    docs = common.read_table(spark, tables_dir, "documents")
    base = F.col("base")

    def labels(column):
        return F.array_join(F.array_sort(F.collect_set(column)), ",")

    found = license_spans(docs).groupBy("row_id", "row_hash").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first"))).cast("long").alias("last_word"),
        labels(F.when(base, F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"),
        F.max("share").alias("score"))
    rows = common.keyed_texts(docs)
    sizes = rows.select("row_id", "row_hash", F.size(common.word_array(F.col("text"))).cast("long").alias("n_words"))
    return (sizes.join(found, common.same_row(sizes, found), "left")
            .select(sizes["row_id"].alias("doc_id"), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"),
                    "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))
