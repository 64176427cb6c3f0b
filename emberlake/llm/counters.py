"""Approximate counters of a fixed size, filled by all tasks and merged in Spark.

Counters only go up to two. Tasks send theirs in blocks and leave untouched blocks out, so
a small task sends little. What comes back is one bit per counter, whatever the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCK = 4096


def _fill(slots: Callable[[pa.RecordBatch], np.ndarray], size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.uint8)
        for batch in batches:
            if batch.num_rows:
                slot, times = np.unique(slots(batch), return_counts=True)
                counts[slot] = np.minimum(counts[slot] + times, 2)
        blocks = counts.reshape(-1, _BLOCK)
        for at in np.array_split(np.flatnonzero(blocks.any(axis=1)), 16):
            yield pa.RecordBatch.from_arrays(
                [pa.array(at, pa.int32()), pa.array([blocks[b].tobytes() for b in at], pa.binary())], names=["block", "counts"])
    return run


def _merge(above: int):
    """Adds up sorted blocks; of each, one bit per counter says whether it exceeds ``above``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total, found = None, None, []
        for batch in batches:
            for at, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if at != block:
                    found.append((block, total))
                    block, total = at, np.zeros(_BLOCK, np.uint8)
                total = np.minimum(total + np.frombuffer(counts, np.uint8), 2)
        found = [(b, np.packbits(t > above).tobytes()) for b, t in [*found, (block, total)] if b is not None]
        yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in found], pa.int32()), pa.array([t for _, t in found], pa.binary())],
                                         names=["block", "bits"])
    return run


def counters_above(rows: DataFrame, slots: Callable[[pa.RecordBatch], np.ndarray], size: int, above: int) -> np.ndarray:
    """One bit per counter: whether more than ``above`` (0 or 1) of all ``slots`` fell on it.

    ``slots`` gives the counters that a batch of ``rows`` adds one to; ``size`` is the
    number of counters, a multiple of 4096.
    """
    merged = (rows.mapInArrow(_fill(slots, size), "block int, counts binary").repartition("block")
              .sortWithinPartitions("block").mapInArrow(_merge(above), "block int, bits binary"))
    bits = np.zeros((size // _BLOCK, _BLOCK // 8), np.uint8)
    # At most ``size`` bits in all.
    for block, found in merged.collect():
        bits[block] = np.frombuffer(found, np.uint8)
    return bits.reshape(-1)


def read_bits(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether the bit of each slot is set."""
    return (bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)
