"""Exact de-duplication by sorting content.

Rows are range-partitioned by sampled splitters and sorted by their whole normalised text,
so equal texts become neighbours, which are compared in full; each run of equal texts keeps
the row with the smallest id. Splitters have a bounded size however long texts are: the
text's head, its digest and the row id. One text repeated very often therefore spreads over
many partitions. The texts at both ends of a partition's range, the only ones that can go on
in another partition, are compared in full across partitions afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import common

HEAD_CHARS = 32
DIGEST_CHARS = 64


def collapse_spaces(text: Column) -> Column:
    """Replace each run of ASCII white space by one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def _runs_of_equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (row_id, body, place) sorted by body to one row each with its run's number, first
    id and size, and whether it leads the run.

    At the end come the runs with the lowest and the highest place, with their text in
    ``end_text``. Only the ids of the run that is still open are held, and three texts.
    """
    partition = TaskContext.get().partitionId()
    open_ids: list[pa.Array] = []
    open_text = open_place = None
    runs_done = 0
    ends: dict[str, tuple] = {}

    def rows(ids: pa.Array, places: pa.Array, starts: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        leads = np.zeros(len(ids), bool)
        leads[starts] = True
        return batch_of(ids, ids.take(pa.array(np.repeat(starts, sizes))), np.repeat(sizes, sizes),
                        pc.utf8_slice_codeunits(places, -DIGEST_CHARS), leads,
                        np.repeat(runs_done + np.arange(len(starts)), sizes), pa.nulls(len(ids), pa.string()))

    def batch_of(ids, first_ids, sizes, sha, leads, runs, end_text) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [ids, first_ids, pa.array(sizes, pa.int64()), sha, pa.array(leads, pa.bool_()),
             pa.array(np.full(len(ids), partition), pa.int32()), pa.array(runs, pa.int64()), end_text],
            names=["doc_id", "keep_id", "group_size", "text_sha256", "leads", "part", "run", "end_text"])

    def note_end(place: str, run: int, first_id: pa.Array, size: int, text: str) -> None:
        found = (place, run, first_id, size, text)
        if not ends or place < ends["low"][0]:
            ends["low"] = found
        if "high" not in ends or place > ends["high"][0]:
            ends["high"] = found

    def close_open_run() -> pa.RecordBatch:
        ids = pa.concat_arrays(open_ids)
        note_end(open_place, runs_done, ids[:1], len(ids), open_text)
        return rows(ids, pa.array([open_place] * len(ids), pa.string()), np.array([0]), np.array([len(ids)]))

    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        ids, text, place = (batch.column(i) for i in range(3))
        new = np.ones(n, bool)
        new[0] = open_text is None or text[0].as_py() != open_text
        if n > 1:
            new[1:] = ~pc.equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        first = int(starts[0]) if len(starts) else n
        if first:
            open_ids.append(ids[:first])
        if not len(starts):
            continue
        if open_ids:
            yield close_open_run()
            runs_done += 1
        last = int(starts[-1])
        if last > first:
            sizes = np.diff(starts)
            led = place.take(pa.array(starts[:-1]))
            for extreme in pc.min_max(led).values():
                k = pc.index(led, extreme).as_py()
                at = int(starts[k])
                note_end(extreme.as_py(), runs_done + k, ids[at:at + 1], int(sizes[k]), text[at].as_py())
            yield rows(ids[first:last], place[first:last], starts[:-1] - first, sizes)
            runs_done += len(sizes)
        open_ids = [ids[last:]]
        open_text, open_place = text[last].as_py(), place[last].as_py()
    if open_ids:
        yield close_open_run()
        for _, run, first_id, size, text in {end[1]: end for end in ends.values()}.values():
            yield batch_of(pa.nulls(1, first_id.type), first_id, [size], pa.nulls(1, pa.string()), [False], [run],
                           pa.array([text], pa.string()))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 normalise=collapse_spaces) -> DataFrame:
    """One row per input row: its id, the id that its text keeps, and the group's size.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the
    normalised text). Null texts count as empty, and empty texts equal each other. A
    missing id sorts last. Exactly one row of each group is kept, also where the
    smallest id repeats. An empty table gives no rows.
    """
    common.text_batches(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    body = normalise(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    rows = docs.select(F.col(id_col).alias("row_id"), body.alias("body")).select(
        "row_id", "body", F.concat(F.substring("body", 1, HEAD_CHARS), F.sha2("body", 256)).alias("place"))
    by_id = F.col("row_id").asc_nulls_last()
    runs = common.stage(
        rows.repartitionByRange("place", by_id).sortWithinPartitions("body", by_id)
        .mapInArrow(_runs_of_equal_neighbours,
                    f"doc_id {id_type}, keep_id {id_type}, group_size long, text_sha256 string, "
                    "leads boolean, part int, run long, end_text string"),
        "sorted-runs")
    # At most two runs per partition, so this side is always small enough to broadcast.
    # Partitions follow each other in the order of ids, so the first one has the smallest.
    across = (runs.filter(F.col("end_text").isNotNull()).groupBy("end_text")
              .agg(F.min_by("keep_id", "part").alias("first_id"), F.min("part").alias("first_part"),
                   F.sum("group_size").alias("rows"), F.collect_list(F.struct("part", "run")).alias("parts"))
              .filter(F.size("parts") > 1)
              .select("first_id", "first_part", "rows", F.inline("parts")))
    spread = F.col("first_part").isNotNull()
    return (runs.filter(F.col("end_text").isNull()).join(F.broadcast(across), ["part", "run"], "left")
            .select("doc_id", F.when(spread, F.col("first_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("rows", "group_size").alias("group_size"),
                    (F.col("leads") & (~spread | (F.col("part") == F.col("first_part")))).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with the copy of its text that stays."""
    return exact_groups(common.read_table(spark, tables_dir, "documents"))


# The same groups stated as a grouped count, for comparison on small tables.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents),
     g AS (SELECT body, min(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY body)
SELECT t.doc_id, g.keep_id, g.group_size, t.doc_id = g.keep_id AS kept, sha256(t.body) AS text_sha256
FROM t JOIN g ON t.body = g.body
"""
