"""Benchmark decontamination by winnowing.

Both sides keep the smallest word k-gram hash of every sliding window of grams, so any
span of ``span_words`` words that a document shares with an item leaves the same
fingerprint on both. Fingerprints are joined and each hit is extended word by word to
the span it proves. Items shorter than a span must occur whole; for them every gram of
the item's length is a fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import common

SPAN_WORDS = 13
GRAM_WORDS = 8

# A document is contaminated when its hit words are at least one in this many.
WORDS_PER_HIT = 20

# Item fingerprints up to this many rows (about 250 bytes each) are sent to every task.
SMALL_FINGERPRINTS = 200_000


def winnow(texts: DataFrame, span: int, gram: int) -> DataFrame:
    """The selected fingerprints of ``row_id, row_hash, words`` rows.

    Of each ``span`` words in a row, the leftmost smallest hash of ``gram`` words is
    selected; a gram that several windows select is given once. ``at`` is its first
    word's position; ``near`` holds the words that can lie in a span with it, of which it
    is number ``middle``.
    """
    windows, reach = span - gram + 1, span - gram
    # A gram's place in its window takes the lowest bits of its hash, so that one minimum
    # gives the smallest hash and, among equal ones, the leftmost.
    places = 1 << (windows - 1).bit_length()
    # One row per window, so that the rest is compiled code instead of array functions,
    # which Spark interprets element by element.
    starts = F.when(F.size("words") >= span, F.sequence(F.lit(0), F.size("words") - span))
    rows = (texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .select("row_id", "row_hash", "words", "hashes", F.explode_outer(starts).alias("start"))
            .filter(F.col("start").isNotNull()))

    def with_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        return df.select("row_id", "row_hash", "words", "start", *[c.alias(name) for name, c in columns.items()])

    def gram_hash(first: int) -> Column:
        mixed = F.col(f"word{first}")
        for j in range(1, gram):
            mixed = mixed.bitwiseXOR(F.shiftleft(f"word{first + j}", j))
        return mixed.bitwiseAND(F.lit(-places))

    def smallest(first: int) -> Column:
        own = [F.col(f"gram{first + j}").bitwiseOR(F.lit(j)) for j in range(windows)]
        return F.least(*own) if windows > 1 else own[0]

    def place(value: str) -> Column:
        return F.col(value).bitwiseAND(F.lit(places - 1)).cast("int")

    # Word and gram 0 are those just before the window: they tell what the last window selected.
    rows = with_columns(rows, {f"word{j}": F.get("hashes", F.col("start") + (j - 1)) for j in range(span + 1)})
    rows = with_columns(rows, {f"gram{j}": gram_hash(j) for j in range(windows + 1)})
    rows = with_columns(rows, {"last": smallest(0), "pick": smallest(1)})
    # A filter on "last" and "pick" would be moved below them with all they are made of, in
    # a method too large to compile; one on a generated column stays here.
    again = (F.col("start") > 0) & (place("last") == place("pick") + 1)
    rows = (rows.select("row_id", "row_hash", "words", "start",
                        F.explode_outer(F.array(F.when(~again, F.col("pick")))).alias("pick"))
            .filter(F.col("pick").isNotNull()))
    at = F.col("start") + place("pick")
    return rows.select("row_id", "row_hash", F.col("pick").bitwiseAND(F.lit(-places)).alias("mark"), at.alias("at"),
                       F.slice("words", F.greatest(at - reach, F.lit(0)) + 1, reach + span).alias("near"),
                       F.least(at, F.lit(reach)).alias("middle"))


def _matching_run(step: int, first: int, length: int) -> Column:
    """How many words in a row agree between both sides, going by ``step`` from the word
    ``first`` places after the fingerprint's."""
    run = F.lit(0)
    for j in reversed(range(length)):
        here = first + step * j
        run = F.when(F.get(F.col("d.near"), F.col("d.middle") + here)
                     == F.get(F.col("i.near"), F.col("i.middle") + here), run + 1).otherwise(0)
    return run


def _hits(docs: DataFrame, items: DataFrame, span: int, gram: int) -> DataFrame:
    """Spans ``[first, last)`` of document words proven to occur in an item."""
    reach = span - gram
    marks = common.stage(winnow(items, span, gram).select(F.col("row_id").alias("item_id"), "mark", "near", "middle"),
                         "item-marks")
    if marks.count() <= SMALL_FINGERPRINTS:
        marks = F.broadcast(marks)
    return (winnow(docs, span, gram).alias("d").join(marks.alias("i"), "mark")
            .select("d.row_id", "d.row_hash", "i.item_id", "d.at",
                    _matching_run(-1, -1, reach).alias("before"),
                    _matching_run(1, 0, span).alias("after"))
            .filter((F.col("after") >= gram) & (F.col("before") + F.col("after") >= span))
            .select("row_id", "row_hash", "item_id", (F.col("at") - F.col("before")).alias("first"),
                    (F.col("at") + F.col("after")).alias("last")))


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", span_words: int = SPAN_WORDS,
                      gram_words: int = GRAM_WORDS) -> DataFrame:
    """One row per document: its words, the words that occur in items, and those items.

    Columns: ``row_id, row_hash, n_words, n_hit, items, spans``. A word is hit when it
    lies in a run of ``span_words`` words that an item contains, or in a whole
    occurrence of a shorter item. Null and empty texts have no words, hit nothing and
    are never hit. Rows that repeat both id and text get equal results each. Without
    items, or without documents, nothing is hit.
    """
    def words_of(df: DataFrame, id_name: str, text_name: str) -> DataFrame:
        rows = common.keyed_texts(df, id_name, text_name)
        return rows.select("row_id", "row_hash", common.word_array(F.col("text")).alias("words"))

    doc_words = words_of(docs, id_col, text_col)
    item_words = words_of(items, item_id_col, item_text_col).withColumn("length", F.size("words"))
    # Lengths of items shorter than a span: at most span_words - 1 values.
    short = [r.length for r in item_words.filter((F.col("length") > 0) & (F.col("length") < span_words))
             .select("length").distinct().collect()]
    hits = _hits(doc_words, item_words.filter(F.col("length") >= span_words), span_words, gram_words)
    for n in sorted(short):
        hits = hits.union(_hits(doc_words, item_words.filter(F.col("length") == n), n, n))
    # Spans in order of start; each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("first", "last"))),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            (acc["words"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"], acc["end"]))).alias("words"),
            F.greatest(acc["end"], s["last"]).alias("end")))
    found = hits.groupBy("row_id", "row_hash").agg(
        covered["words"].cast("long").alias("n_hit"), F.collect_set("item_id").alias("items"),
        F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans"))
    rows = common.keyed_texts(docs, id_col, text_col)
    sizes = rows.select("row_id", "row_hash", common.word_count(F.col("text")).alias("n_words"))
    return (sizes.join(found, common.same_row(sizes, found), "left")
            .select(sizes["row_id"], sizes["row_hash"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast(found.schema["items"].dataType)).alias("items"),
                    F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans")))


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with its overlap with the stored benchmark."""
    found = benchmark_overlap(common.read_table(spark, tables_dir, "documents"),
                              common.read_table(spark, tables_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(F.col("row_id").alias("doc_id"), "n_words", "n_hit",
                        F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
