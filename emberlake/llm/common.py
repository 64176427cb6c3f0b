"""Helpers shared by the text operators: row identity, words, staging and file access.

Two rows are the same document when both their id and their text are equal. Operators
identify a row by the pair ``(row_id, row_hash)``, so missing or repeated ids never mix
up different texts, and they read only the id and text columns, so no other column of
the input can clash with theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

# Everything that separates words: ASCII characters other than letters and digits.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Rows per Arrow batch for texts: long documents must not add up to huge batches.
TEXT_BATCH_ROWS = 2000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row_id``, ``row_hash`` and ``text`` (null texts become empty) of every row."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("row_id"), F.xxhash64(text).alias("row_hash"), text.alias("text"))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on row identity; missing ids equal each other."""
    return left["row_id"].eqNullSafe(right["row_id"]) & (left["row_hash"] == right["row_hash"])


def rows_matching(docs: DataFrame, rows: DataFrame, how: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, that are (``left_semi``) or are not
    (``left_anti``) named by ``rows`` (``row_id``, ``row_hash``)."""
    text = F.coalesce(F.col(f"d.`{text_col}`").cast("string"), F.lit(""))
    return docs.alias("d").join(
        rows.alias("r"),
        F.col(f"d.`{id_col}`").eqNullSafe(F.col("r.row_id")) & (F.xxhash64(text) == F.col("r.row_hash")), how)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; all-ASCII texts take the faster built-in."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def word_array(text: Column) -> Column:
    """The lower-cased words of a text, in order."""
    return F.array_remove(F.split(ascii_lower(text), WORD_BREAK), "")


def word_count(text: Column) -> Column:
    """The number of words, which letter case does not change."""
    return F.size(F.array_remove(F.split(text, ANY_CASE_WORD_BREAK), "")).cast("long")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    Later steps then start from files that every executor sees, not from the work of
    executors that may be lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled texts, chosen by a hash of the id: ``doc_id, text, label``."""
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # ``chosen`` holds at most ``limit`` ids.
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "label"))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> list:
    """The same rows on the driver, in the order of their ids."""
    return labelled_rows(docs, labels, label, limit).orderBy("doc_id", "text").collect()


def text_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches that carry texts to Python workers."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")) > TEXT_BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_BATCH_ROWS))


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a shared folder, for use inside tasks."""
    if uri.startswith(("s3a://", "s3n://")):
        # Spark's names for the same storage.
        uri = "s3" + uri[3:]
    if "://" in uri or uri.startswith("file:"):
        if uri.startswith("file:") and not uri.startswith("file://"):
            uri = "file://" + uri[len("file:"):]
        return pyarrow.fs.FileSystem.from_uri(uri)
    return pyarrow.fs.LocalFileSystem(), uri


def write_once(folder: str, name: str, attempt: int, chunks: Iterator[bytes]) -> int:
    """Write a file under a name of this attempt, then give it its final name.

    A repeated or speculative attempt writes the same bytes, so it does not matter whose
    file stays where a file system does not replace files. Returns the number of bytes.
    """
    fs, path = open_folder(folder)
    fs.create_dir(path, recursive=True)
    temporary = f"{path}/.{name}.{attempt}"
    size = 0
    with fs.open_output_stream(temporary) as out:
        for chunk in chunks:
            out.write(chunk)
            size += len(chunk)
    try:
        fs.move(temporary, f"{path}/{name}")
    except OSError:
        if fs.get_file_info(f"{path}/{name}").type == pyarrow.fs.FileType.NotFound:
            raise
        fs.delete_file(temporary)
    return size
