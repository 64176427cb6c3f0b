"""The tree of conversation beginnings, to find turns that many conversations share.

Every node is a sequence of turns that some conversation starts with; the root is the
empty one. The tree says how many conversations go through a node and how many words
would be saved if its turns were stored, or computed, once.

Most conversations soon take a way of their own, so most nodes have a single member. A
count-min sketch of all nodes' digests screens them: an estimate of one proves a single
member, and such tails are given out where they are, without a shuffle. Only nodes that
may be shared are grouped exactly. The sketch has a fixed size; where it is too small for
a corpus, more nodes go the exact way and the result stays the same.

Turns are read in sorted order over range partitions, whose open ends are joined by
digests that can be combined, so one endless conversation spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.llm import common
from emberlake.llm.counters import counters_above, read_bits
from emberlake.session import checkpointed

# A prefix's digest is a polynomial of its turns' digests modulo this prime.
PRIME = (1 << 127) - 1
BASE = 0x5851F42D4C957F2D14057B7EF767814F

SKETCH_ROWS = 2
SKETCH_WIDTH = 1 << 24

# A key with more than this share of the rows is joined by broadcast, not by shuffle.
HOT_SHARE = 1000

_PREFIX = "depth long, node binary, words long, words_so_far long, ends boolean"


def _turn_rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row that opens each conversation and a row per turn, as digests, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    words = F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long")
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.lit(True).alias("said"), F.col("turn").alias("turn"), digest.alias("digest"), words.alias("words"))
    opened = conversations.filter(F.col("conv_id").isNotNull()).select("conv_id").distinct().select(
        "conv_id", F.lit(False), F.lit(None).cast(turns.schema["turn"].dataType), F.lit(""), F.lit(0).cast("long"))
    order = ["conv_id", "said", F.col("turn").asc_nulls_first(), "digest"]
    return checkpointed(rows.union(opened).repartitionByRange(*order).sortWithinPartitions(*order)
                        .select("conv_id", "said", "digest", "words"))


def _advance(state: tuple[int, int, int], said: list, digests: list, words: list) -> Iterator[tuple[int, int, int]]:
    """Depth, digest and words of the prefix that ends at each row, from ``state`` on."""
    depth, value, total = state
    for is_turn, digest, count in zip(said, digests, words):
        if is_turn:
            depth, value, total = depth + 1, (value * BASE + int(digest, 16) + 1) % PRIME, total + count
        else:
            depth, value, total = 0, 1, 0
        yield depth, value, total


def _open_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per partition: its first id, its last id, whether that conversation opens here, and
    how it has gone on since the partition's start."""
    first = last = None
    opens, state = False, (0, 0, 0)
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, said = batch.column(0), batch.column(1)
        first = ids[:1] if first is None else first
        last = ids[-1:]
        starts = np.flatnonzero(~said.to_numpy(zero_copy_only=False))
        at = int(starts[-1]) if len(starts) else 0
        opens = opens or bool(len(starts))
        for state in _advance(state, *(batch.column(i)[at:].to_pylist() for i in (1, 2, 3))):
            pass
    if first is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), first, last, pa.array([opens]),
             pa.array([state[0]], pa.int64()), pa.array([str(state[1])]), pa.array([state[2]], pa.int64())],
            names=["part", "first_id", "last_id", "opens", "depth", "digest", "words"])


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth: ``conv_id, depth, node, words, words_so_far, ends``.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``, missing ones
    first, ties by content. Null roles and texts are empty. Turns without a conversation id
    belong to none and are left out. ``conversations`` (``conv_id``) may name conversations
    that have no turn. ``node`` is the digest of the first ``depth`` turns.
    """
    rows = _turn_rows(turns, turns if conversations is None else turns.select("conv_id").union(conversations.select("conv_id")))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    # One row per partition.
    ends = rows.mapInArrow(_open_ends, f"part int, first_id {id_type}, last_id {id_type}, opens boolean, depth long, "
                                       "digest string, words long").sort("part").collect()
    before, after, state = {}, {}, (0, 0, 0)
    for row, following in zip(ends, [*ends[1:], None]):
        before[row.part] = state
        after[row.part] = following is not None and following.first_id == row.last_id
        if row.opens:
            state = (row.depth, int(row.digest), row.words)
        else:
            state = (state[0] + row.depth, (state[1] * pow(BASE, row.depth, PRIME) + int(row.digest)) % PRIME,
                     state[2] + row.words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        state, held = before.get(part), None

        def out(batch: pa.RecordBatch, goes_on: bool) -> pa.RecordBatch:
            """The rows with whether each is its conversation's last."""
            ids = batch.column(0)
            last = np.append(~pc.equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False).astype(bool), not goes_on)
            return batch.append_column("ends", pa.array(last))

        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                yield out(held, batch.column(0)[0] == held.column(0)[-1])
            values = list(_advance(state, *(batch.column(i).to_pylist() for i in (1, 2, 3))))
            state = values[-1]
            depth, digest, total = zip(*values)
            held = pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(depth, pa.int64()), pa.array([d.to_bytes(16, "little") for d in digest], pa.binary()),
                 batch.column(3), pa.array(total, pa.int64())],
                names=["conv_id", "depth", "node", "words", "words_so_far"])
        if held is not None:
            yield out(held, after[part])

    return rows.mapInArrow(run, f"conv_id {id_type}, {_PREFIX}")


def _slots(nodes: pa.Array, width: int) -> np.ndarray:
    """The sketch's counter for each node, per sketch row."""
    words = np.frombuffer(b"".join(nodes.to_pylist()), "<u8").reshape(-1, 2)
    return np.stack([(words[:, r % 2] >> np.uint64(24 * (r // 2))) % np.uint64(width) + np.uint64(r * width)
                     for r in range(SKETCH_ROWS)]).astype(np.int64)


def screened(rows: DataFrame, width: int = SKETCH_WIDTH) -> DataFrame:
    """``rows`` with ``single``, true only where the node has certainly one member, and
    ``tail``, true only where the node above has one, too."""
    bits = counters_above(rows.select("node"), lambda batch: _slots(batch.column(0), width), SKETCH_ROWS * width, 1)
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                single = ~read_bits(shared.value, _slots(batch.column("node"), width)).all(axis=0)
                # A conversation's rows follow one another.
                tail = single & np.append(False, single[:-1]) & (batch.column("depth").to_numpy() > 0)
                yield batch.append_column("single", pa.array(single)).append_column("tail", pa.array(tail))

    id_type = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"conv_id {id_type}, {_PREFIX}, single boolean, tail boolean")


def _join_by_size(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join each row to its group, where ``size`` is the number of rows of the group.

    Fewer than ``HOT_SHARE`` groups can each hold more than that part of the rows, so
    these are broadcast and their rows stay where they are.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) * HOT_SHARE > total
    hot = groups.filter(is_hot)
    usual = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups.filter(~is_hot), key)
    return usual.unionByName(rows.join(F.broadcast(hot), key))


def prefix_tree(rows: DataFrame, width: int = SKETCH_WIDTH) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree over ``rows`` (from ``prefixes``), and who ends at shared ones.

    Nodes: ``node``; ``conv_id``, the smallest conversation that starts with it; ``depth``;
    ``parent_conv_id``, the same of the node one turn shorter; ``n_convs``, conversations
    that start with it; ``n_children``; ``n_leaves``, nodes without children from it on;
    ``saved_words``, the words of repeated turns from it on; ``only_end``, whether its one
    conversation ends there (null where several may share it). The second table has
    ``node, conv_id`` of conversations that end where ``only_end`` is null. No
    conversations give no rows.

    A conversation is the smallest of its nodes from some depth on. Up to there its turns
    repeat a smaller conversation, which says what every node above saves: sums over
    members replace walks over the tree, whatever its depth.
    """
    rows = common.stage(screened(rows, width), "prefixes")
    shared = rows.filter(~F.col("single"))
    nodes = common.stage(shared.groupBy("node").agg(
        F.min("conv_id").alias("first_id"), F.count(F.lit(1)).alias("members"),
        F.every("ends").alias("childless")), "nodes")
    repeats = F.col("conv_id") != F.col("first_id")
    members = common.stage(_join_by_size(shared, nodes, "node", "members"), "members")
    conversations = common.stage(members.groupBy("conv_id").agg(
        F.count(F.when(repeats, 1)).alias("own_depth"),
        F.max(F.when(repeats, F.col("first_id"))).alias("model_id"),
        F.coalesce(F.max(F.when(repeats, F.col("words_so_far"))), F.lit(0)).alias("repeated_words"),
        F.every(~F.col("ends") | F.col("childless") & ~repeats).alias("own_leaf"),
        F.count(F.lit(1)).alias("depths")), "conversations")
    parent = (F.when(F.col("depth") == 0, None).when(F.col("own_depth") == F.col("depth"), F.col("model_id"))
              .otherwise(F.col("conv_id")))
    above = F.col("words_so_far") - F.col("words")
    grouped = _join_by_size(members, conversations, "conv_id", "depths").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.min(F.when(~repeats, parent)).alias("parent_conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.count(F.when(~F.col("ends") & (F.col("own_depth") <= F.col("depth") + 1), 1)).alias("n_children"),
        F.count(F.when(F.col("own_leaf"), 1)).alias("n_leaves"),
        F.sum(F.greatest(F.col("repeated_words") - above, F.lit(0))).alias("saved_words"),
        F.lit(None).cast("boolean").alias("only_end"))

    def alone(tails: DataFrame, parent: Column) -> DataFrame:
        return tails.select(
            "node", "conv_id", "depth", parent.alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
            F.when(F.col("ends"), 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
            F.lit(0).cast("long").alias("saved_words"), F.col("ends").alias("only_end"))

    # About one node per conversation, the tail's first, may hang on a shared one.
    joints = rows.filter("single AND NOT tail").join(conversations.select("conv_id", "own_depth", "model_id"), "conv_id", "left")
    found = grouped.unionByName(alone(joints, parent)).unionByName(alone(rows.filter("tail"), F.col("conv_id")))
    return found, members.filter("ends").select("node", "conv_id")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, id) rows to comma-joined pieces, at most one per node and batch."""
    part, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        if batch.num_rows:
            nodes, ids = batch.column(0), batch.column(1).cast(pa.string()).to_pylist()
            starts = np.flatnonzero(np.append(True, pc.not_equal(nodes[1:], nodes[:-1]).to_numpy(zero_copy_only=False)))
            pieces = [",".join(ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])]
            numbers = [part << 32 | number + i for i in range(len(pieces))]
            number += len(pieces)
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(starts)), pa.array(numbers, pa.int64()), pa.array(pieces)],
                                             names=["node", "number", "ids"])


def _hashed_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pieces to one digest per node; only the digest's state is held."""
    node, state = None, None
    for batch in batches:
        done = []
        for at, piece in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if at == node:
                state.update(b"," + piece.encode())
            else:
                done.append((node, state))
                node, state = at, hashlib.sha256(piece.encode())
        yield _digest_rows(done)
    yield _digest_rows([(node, state)])


def _digest_rows(done: list) -> pa.RecordBatch:
    done = [(node, state.hexdigest()) for node, state in done if state]
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                      names=["node", "ids_sha256"])


def id_list_digests(ends: DataFrame) -> DataFrame:
    """``node, ids_sha256``: of each node's ``conv_id`` values, ascending and comma-joined.

    Ids are joined where range partitions hold them, so a node where very many
    conversations end sends few, long pieces to the task that hashes them in turn.
    """
    return (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").select("node", "conv_id")
            .mapInArrow(_joined_ids, "node binary, number long, ids string")
            .repartition("node").sortWithinPartitions("node", "number")
            .mapInArrow(_hashed_pieces, "node binary, ids_sha256 string"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, width: int = SKETCH_WIDTH) -> DataFrame:
    """The tree's nodes with the digest of the conversations that end at each.

    ``width`` is the number of counters in a row of the sketch, a multiple of 4096.
    """
    nodes, ends = prefix_tree(prefixes(turns, conversations), width)
    own = F.when(F.col("only_end"), F.col("conv_id").cast("string")).otherwise("")
    return nodes.join(id_list_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens"),
        F.coalesce("ids_sha256", F.sha2(own, 256)).alias("ends_sha256"))
