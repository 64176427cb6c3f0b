"""Repeated passages deleted from later documents by aligning pairs of documents.

Candidate pairs come from rare line hashes: from every line on and up to every line, the
hash of as many whole lines as make up ``min_words`` words, long enough not to repeat by
chance. Each such hash pairs its later holders with its first one, so a passage in very
many documents gives one pair per document, and every line of a passage lies in some hash
whose first holder has that line too. A pair's lines are aligned by patience diff (lines unique on
both sides, in the longest common order, grown over equal neighbours), and aligned blocks
of at least ``min_words`` words are deleted from the later document. Blocks that moved or
repeat, which an alignment cannot hold, are then looked up by their hashes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import common

MIN_WORDS = 50

# Over how many copies of an earlier document its pairs are dealt, at most.
MOST_COPIES = 1024


def passage_marks(lines: list[int], words: list[int], min_words: int) -> dict[tuple[int, int], int]:
    """``(start, end)`` -> hash of the lines between, for the fewest lines that hold
    ``min_words`` words from each line on and up to each line.

    Every line of a longer passage lies in one of the passage's own marks: in the one that
    starts with it or, near the passage's end, in the one that ends with the passage.
    """
    spans, end, held = set(), 0, 0
    for start in range(len(lines)):
        while end < len(lines) and held < min_words:
            held += words[end]
            end += 1
        if held < min_words:
            break
        spans.add((start, end))
        held -= words[start]
    start, held = 0, 0
    for end in range(1, len(lines) + 1):
        held += words[end - 1]
        while start < end and held - words[start] >= min_words:
            held -= words[start]
            start += 1
        if held >= min_words:
            spans.add((start, end))
    raw = np.array(lines, np.int64).tobytes()
    return {(start, end): xxhash.xxh64_intdigest(raw[8 * start:8 * end]) - (1 << 63) for start, end in sorted(spans)}


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, in order, whose second members rise."""
    tails, ends, before = [], [], [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        k = bisect_left(tails, b)
        before[i] = ends[k - 1] if k else -1
        tails[k:k + 1], ends[k:k + 1] = [b], [i]
    found, i = [], ends[-1] if ends else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def repeated_lines(later: list[int], earlier: list[int], words: list[int], earlier_words: list[int],
                   min_words: int = MIN_WORDS) -> set[int]:
    """Lines of ``later`` that lie in a block of at least ``min_words`` words of ``earlier``."""
    cut: set[int] = set()

    def grow(a: int, b: int) -> int:
        """Cut the common block around an equal pair of lines; returns the line after it."""
        first = a
        while first and b - (a - first) and later[first - 1] == earlier[b - (a - first) - 1]:
            first -= 1
        last = a
        while last + 1 < len(later) and b + last + 1 - a < len(earlier) and later[last + 1] == earlier[b + last + 1 - a]:
            last += 1
        if sum(words[first:last + 1]) >= min_words:
            cut.update(range(first, last + 1))
        return last + 1

    count_a, count_b = Counter(later), Counter(earlier)
    place = {line: b for b, line in enumerate(earlier) if count_b[line] == 1}
    done = 0
    for a, b in _longest_rising([(a, place[line]) for a, line in enumerate(later) if count_a[line] == 1 and line in place]):
        if a >= done:
            done = grow(a, b)
    moved: dict[int, int] = {}
    for (b, _), mark in passage_marks(earlier, earlier_words, min_words).items():
        moved.setdefault(mark, b)
    for (a, end), mark in passage_marks(later, words, min_words).items():
        if mark in moved and not cut.issuperset(range(a, end)):
            grow(a, moved[mark])
    return cut


def _sheets(min_words: int):
    """Texts to their lines' hashes and word counts, and the marks of their passages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            lines, words, marks = [], [], []
            for text in batch.column(2):
                parts = text.as_py().split("\n")
                lines.append([digest(p) - (1 << 63) for p in parts])
                words.append([len(p.split()) for p in parts])
                marks.append(list(set(passage_marks(lines[-1], words[-1], min_words).values())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(lines, pa.list_(pa.int64())),
                 pa.array(words, pa.list_(pa.int32())), pa.array(marks, pa.list_(pa.int64()))],
                names=["row_id", "row_hash", "lines", "words", "marks"])
    return run


def _alignments(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = [sorted(repeated_lines(*(column[i].as_py() for column in batch.columns[2:6]), min_words))
                    for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cuts, pa.list_(pa.int32()))],
                                             names=["row_id", "row_hash", "cut"])
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """``row_id, row_hash, cut``: for documents that repeat an earlier one, the lines to delete.

    Lines count from 0. Documents are ordered by id (missing ids last), then by text
    hash. Null and empty texts repeat nothing, and rows that repeat both id and text are
    one document. Passages that a document repeats only within itself stay.
    """
    return _passages_to_cut(_staged_sheets(docs, id_col, text_col, min_words), min_words)


def _staged_sheets(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    common.text_batches(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    return common.stage(common.keyed_texts(docs, id_col, text_col).mapInArrow(
        _sheets(min_words),
        f"row_id {id_type}, row_hash long, lines array<long>, words array<int>, marks array<long>"), "lines")


def _passages_to_cut(sheets: DataFrame, min_words: int) -> DataFrame:
    id_type = sheets.schema["row_id"].dataType.simpleString()
    place = F.struct(F.col("row_id").isNull().alias("missing"), "row_id", "row_hash")
    marks = sheets.select(place.alias("place"), F.explode("marks").alias("mark"))
    firsts = (marks.groupBy("mark").agg(F.min("place").alias("first"), F.max("place").alias("last"))
              .filter("first < last").select("mark", "first"))
    pairs = marks.join(firsts, "mark").filter("place > first").select("place", "first").distinct()
    later = sheets.select(place.alias("place"), F.col("lines").alias("later"), F.col("words").alias("later_words"))
    earlier = sheets.select(place.alias("first"), F.col("lines").alias("earlier"), F.col("words").alias("earlier_words"))
    # A document that very many others repeat is copied, so that its pairs spread over tasks.
    pairs = pairs.withColumn("copy", F.pmod(F.xxhash64("place"), F.lit(MOST_COPIES)))
    copies = earlier.dropDuplicates(["first"]).join(pairs.select("first", "copy").distinct(), "first")
    cuts = common.stage(
        pairs.join(later.dropDuplicates(["place"]), "place").join(copies, ["first", "copy"])
        .select("place.row_id", "place.row_hash", "later", "earlier", "later_words", "earlier_words")
        .mapInArrow(_alignments(min_words), f"row_id {id_type}, row_hash long, cut array<int>"), "cuts")
    return (cuts.groupBy("row_id", "row_hash").agg(F.array_distinct(F.flatten(F.collect_list("cut"))).alias("cut"))
            .filter(F.size("cut") > 0))


def _text_in_one_row(docs: DataFrame, repeated: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with the text of each document in ``repeated`` left in one of its rows, empty in the others."""
    once = common.rows_matching(docs, repeated, "left_anti", id_col, text_col)
    # Staged, so that a row keeps its number however often it is read.
    rows = common.stage(
        common.rows_matching(docs, repeated, "left_semi", id_col, text_col)
        .select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                F.monotonically_increasing_id().alias("number")), "repeated-rows")
    text = F.col(f"row.`{text_col}`")
    firsts = (rows.groupBy(F.col(f"row.`{id_col}`").alias("row_id"), F.xxhash64(text).alias("row_hash"))
              .agg(F.min("number").alias("number")).select("number", F.lit(True).alias("first")))
    return once.union(rows.join(firsts, "number", "left").select(*[
        F.when(F.col("first"), text).otherwise("").alias(c) if c == text_col else F.col(f"row.`{c}`")
        for c in docs.columns]))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_words: int = MIN_WORDS) -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages deleted from the texts.

    A document that only repeats earlier ones is left with an empty text. So are, but for
    one, rows that repeat both id and text, if the text is long enough to be a passage.
    """
    sheets = _staged_sheets(docs, id_col, text_col, min_words)
    cuts = _passages_to_cut(sheets, min_words)
    repeated = common.stage(sheets.filter(F.size("marks") > 0).groupBy("row_id", "row_hash").count()
                            .filter("count > 1").select("row_id", "row_hash"), "repeated-documents")
    if not repeated.isEmpty():
        docs = _text_in_one_row(docs, repeated, id_col, text_col)
    text = F.col(f"d.`{text_col}`")
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("c.cut"))
    kept = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    key = F.col(f"d.`{id_col}`").eqNullSafe(F.col("c.row_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("c.row_hash"))
    # The deletions grow with the corpus, so they are merged in at any size, never broadcast.
    return docs.alias("d").join(cuts.alias("c").hint("merge"), key, "left").select(*[
        F.when(F.col("c.cut").isNull(), text).otherwise(kept).alias(c) if c == text_col else F.col(f"d.`{c}`")
        for c in docs.columns])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document's text without the passages that an earlier document has."""
    docs = common.read_table(spark, tables_dir, "documents")
    changed = without_repeats(docs.select("doc_id", "text", F.col("text").alias("before")))
    return changed.select("doc_id", "text", (F.length("before") - F.length("text")).cast("long").alias("removed_chars"))
