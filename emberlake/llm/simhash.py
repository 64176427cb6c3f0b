"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint's 64 bits are cut into blocks. Two fingerprints that differ in at most
``max_distance`` bits agree on all but that many blocks, so each fingerprint is filed
under every choice of ``blocks - max_distance`` blocks and only fingerprints filed
together are compared. Equal fingerprints are one node, however many documents share
them. Where a file holds very many different fingerprints, its members are filed again
under finer blocks, which by construction hold few, so no link is lost and no file is
compared in full.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import common
from emberlake.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Six blocks leave three in common (about 32 bits); sixteen leave thirteen (52 bits),
# where at most 2^12 different fingerprints can be filed together.
COARSE_BLOCKS = 6
FINE_BLOCKS = 16
CROWDED = 4096

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ASCII_LOWER = str.maketrans(common.UPPER, common.LOWER)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words."""
    words = _WORD.findall(text.translate(_ASCII_LOWER))
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(" ".join(words[i:i + shingle_words]), HASH_SEED) for i in range(n)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(n, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``row_id, row_hash, print`` (the fingerprint as a signed 64-bit integer)."""
    common.text_batches(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(2)), np.uint64,
                                 batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values.view(np.int64))],
                                             names=["row_id", "row_hash", "print"])

    return common.keyed_texts(docs, id_col, text_col).mapInArrow(run, f"row_id {id_type}, row_hash long, print long")


def _block_masks(blocks: int, max_distance: int) -> list[int]:
    """Masks that keep every choice of ``blocks - max_distance`` blocks, as signed integers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << (b - a)) - 1) << a for a, b in itertools.pairwise(edges)]
    masks = [sum(chosen) for chosen in itertools.combinations(parts, blocks - max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _filed(prints: DataFrame, blocks: int, max_distance: int) -> DataFrame:
    masks = F.array(*[F.lit(m) for m in _block_masks(blocks, max_distance)])
    return (prints.select("print", F.posexplode(masks).alias("choice", "mask"))
            .select("print", "choice", F.col("print").bitwiseAND(F.col("mask")).alias("bits")))


def _close_pairs(filed: DataFrame, max_distance: int) -> DataFrame:
    a, b = filed.alias("a"), filed.alias("b")
    differing: Column = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print")))
    return (a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.bits") == F.col("b.bits"))
                   & (F.col("a.print") < F.col("b.print")) & (differing <= max_distance))
            .select(F.col("b.print").alias("node"), F.col("a.print").alias("other")))


def close_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs ``node, other`` of different fingerprints at most that many bits apart."""
    coarse = _filed(prints, COARSE_BLOCKS, max_distance)
    sizes = coarse.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    filed = common.stage(coarse.join(sizes, ["choice", "bits"]), "filed-fingerprints")
    crowded = filed.filter(F.col("members") > CROWDED).select("print").distinct()
    return (_close_pairs(filed.filter(F.col("members") <= CROWDED), max_distance)
            .union(_close_pairs(_filed(crowded, FINE_BLOCKS, max_distance), max_distance)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per input row: ``row_id, row_hash, print, component_id, kept``.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most ``max_distance`` bits apart. Null and empty texts have
    fingerprint 0 and link like any other. One document of each component is kept: the
    one with the smallest id (missing ids last) and, of those, the smallest text hash.
    Rows that repeat both id and text are one document. An empty table gives no rows.
    """
    rows = common.stage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = F.struct(F.col("row_id").isNull().alias("missing"), "row_id", "row_hash")
    nodes = common.stage(rows.groupBy("print").agg(F.min(first).alias("first")), "distinct-fingerprints")
    labels = connected_components(close_fingerprints(nodes.select("print"), max_distance))
    placed = (nodes.join(labels.withColumnRenamed("node", "print"), "print", "left")
              .select("print", "first", F.coalesce("label", "print").alias("label")))
    leaders = placed.groupBy("label").agg(F.min("first").alias("leader"))
    groups = placed.join(leaders, "label").select("print", "leader")
    return (rows.join(groups, "print")
            .select("row_id", "row_hash", "print", F.col("leader.row_id").alias("component_id"),
                    (F.col("row_id").eqNullSafe(F.col("leader.row_id"))
                     & (F.col("row_hash") == F.col("leader.row_hash"))).alias("kept")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with its fingerprint and near-duplicate component."""
    found = near_duplicates(common.read_table(spark, tables_dir, "documents"))
    return found.select(F.col("row_id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id", "kept")
