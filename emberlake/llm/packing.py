"""Best-fit packing of documents into training sequences by linear grouping.

Only counts of pieces per length decide the plan, and there are at most as many lengths
as a sequence has tokens, however large the corpus. Long lengths are sorted and split
into groups of equal numbers of pieces, each rounded up to its longest member; the
fullest combinations of these few sizes are chosen; the real lengths are put in their
place; and short pieces go where they fit best. The plan says which pieces of a length,
by their running number, go to which sequences, so every piece finds its place alone.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.llm import common
from emberlake.llm.tokens import shared_encoder

BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
SIZE_GROUPS = 1024

# Pieces shorter than this part of a sequence are placed last, by best fit.
SHORT_PART = 3


def _size_groups(counts: dict[int, int], groups: int) -> list[list[list[int]]]:
    """Long lengths, longest first, in groups of equal numbers: lists of [length, count]."""
    share = -(-sum(counts.values()) // groups)
    found, room = [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                found.append([])
                room = share
            take = min(left, room)
            found[-1].append([length, take])
            left, room = left - take, room - take
    return found


def _fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> list[int]:
    """The groups that fill a sequence best together with one piece of group ``first``."""
    room = capacity - sizes[first]
    used = np.full(room + 1, -1)  # the last group put in to reach each sum
    back = np.zeros(room + 1, np.int64)
    used[0] = -2
    for g in range(first, len(sizes)):
        size, copies = sizes[g], left[g] - (g == first)
        for _ in range(min(copies, room // size)):
            fresh = np.flatnonzero((used[size:] == -1) & (used[:-size] != -1)) + size
            if not len(fresh):
                break
            back[fresh] = fresh - size
            used[fresh] = g
        if used[room] != -1:
            break
    at, chosen = int(np.flatnonzero(used != -1)[-1]), [first]
    while at:
        chosen.append(int(used[at]))
        at = int(back[at])
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS,
                   groups: int = SIZE_GROUPS) -> list[tuple[tuple[int, ...], int]]:
    """How many sequences hold which lengths: ``((length, ...), number of sequences)``."""
    plan = [((capacity,), counts[capacity])] if counts.get(capacity) else []
    short = {n: c for n, c in counts.items() if n < capacity // SHORT_PART and c}
    stock = _size_groups({n: c for n, c in counts.items() if capacity // SHORT_PART <= n < capacity and c}, groups)
    sizes, left = [g[0][0] for g in stock], [sum(c for _, c in g) for g in stock]
    open_rows: dict[int, list] = defaultdict(list)  # free tokens -> [lengths, number]
    first = 0
    while first < len(sizes):
        if not left[first]:
            first += 1
            continue
        chosen = _fullest(sizes, left, first, capacity)
        times = min(left[g] // chosen.count(g) for g in set(chosen))
        for g in chosen:
            left[g] -= times
        # The real lengths of each place, longest first, cut where any of them changes.
        while times:
            same = times
            for g in set(chosen):
                if (places := chosen.count(g)) > 1:
                    same = min(same, max(1, stock[g][0][1] // places))
                else:
                    same = min(same, stock[g][0][1])
            lengths = []
            for g in chosen:
                if stock[g][0][1] < same:
                    same = 1
                lengths.append(stock[g][0][0])
                stock[g][0][1] -= same
                if not stock[g][0][1]:
                    stock[g].pop(0)
            times -= same
            open_rows[capacity - sum(lengths)].append([tuple(lengths), same])
    free = sorted(open_rows)
    for length in sorted(short, reverse=True):
        number = short[length]
        while number:
            at = bisect_left(free, length)
            if at == len(free):
                many = capacity // length
                full, rest = divmod(number, many)
                fresh = ([((length,) * many, full)] if full else []) + ([((length,) * rest, 1)] if rest else [])
                for lengths, times in fresh:
                    room = capacity - sum(lengths)
                    if room not in open_rows:
                        insort(free, room)
                    open_rows[room].append([lengths, times])
                break
            room = free[at]
            row = open_rows[room][-1]
            take = min(number, row[1])
            row[1] -= take
            lengths = row[0] + (length,)
            if not row[1]:
                open_rows[room].pop()
                if not open_rows[room]:
                    del open_rows[room]
                    free.pop(at)
            if room - length not in open_rows:
                insort(free, room - length)
            open_rows[room - length].append([lengths, take])
            number -= take
    return plan + [(lengths, times) for rows in open_rows.values() for lengths, times in rows]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``length, first number, first sequence, offset``, sorted by length and number."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _pieces(tokenizer_file: str, capacity: int, end_id: int):
    """Texts to pieces of at most ``capacity`` ids, numbered per length within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder = shared_encoder(tokenizer_file, keeps_spaces=True)
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            ids, ends = encoder.encode(batch.column(2))
            rows, source = [], []
            for i in range(batch.num_rows):
                own = np.append(ids[ends[i]:ends[i + 1]], np.uint32(end_id)).astype("<u4")
                at, piece = 0, 0
                while at < len(own):
                    length = (len(own) - at) % capacity or capacity
                    rows.append((piece, at, length, zlib.crc32(own[at:at + length].tobytes()), part, seen[length]))
                    source.append(i)
                    seen[length] += 1
                    at, piece = at + length, piece + 1
            if rows:
                where = pa.array(source)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(where), batch.column(1).take(where), *[pa.array(c, pa.int64()) for c in zip(*rows)]],
                    names=["row_id", "row_hash", "piece", "start", "length", "ids_crc32", "part", "number"])
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece with its place: ``row_id, row_hash, piece, start, length,
    ids_crc32, sequence_id, offset``.

    Every row is packed, repeated rows as often as they occur. Null and empty texts are
    one piece that holds the end id. Documents longer than a sequence are cut into full
    pieces, the first of which may be shorter. An empty table gives no rows.
    """
    common.text_batches(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    pieces = common.stage(common.keyed_texts(docs, id_col, text_col).mapInArrow(
        _pieces(tokenizer_file, capacity, end_id),
        f"row_id {id_type}, row_hash long, piece long, start long, length long, ids_crc32 long, part long, number long"),
        "pieces")
    per_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces"))
    before = per_part.select("part", "length", (F.sum("pieces").over(
        Window.partitionBy("length").orderBy("part")) - F.col("pieces")).alias("before"))
    # At most one row per length up to ``capacity``.
    counts = {r.length: r.pieces for r in per_part.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = _places(plan_sequences(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 44 | places[:, 1]
        for batch in batches:
            length, number = (batch.column(name).to_numpy() for name in ("length", "number"))
            row = places[np.searchsorted(keys, length << 44 | number, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return (pieces.join(before, ["part", "length"])
            .select("row_id", "row_hash", "piece", "start", "length", "ids_crc32",
                    (F.col("number") + F.col("before")).alias("number"))
            .mapInArrow(place, f"row_id {id_type}, row_hash long, piece long, start long, length long, "
                               "ids_crc32 long, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every stored document's pieces with their places in training sequences."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    packed = pack_documents(common.read_table(spark, tables_dir, "documents"), tokenizer_file)
    return packed.select(F.col("row_id").alias("doc_id"), F.col("piece").cast("int").alias("piece"), "start", "length",
                         "ids_crc32", "sequence_id", "offset")
