"""Document quality by a byte-level convolutional network.

Learned filters slide over a text's UTF-8 bytes; their responses are averaged over
overlapping chunks that cover the whole text, each filter keeps its strongest chunk, and
these maxima are combined into one probability. Forward and backward passes are numpy:
a filter over one-hot bytes is a sum of table rows, one table per place in the filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import common

# Labelled rows fitted on, at most; chosen by a hash of the id.
TRAINING_ROWS = 3000

FILTERS = 24
WIDTH = 5
HALF_CHUNK = 64
SEGMENT_BYTES = 1 << 16
GOOD = 0.7


@dataclass
class QualityModel:
    """Filter ``tables`` (place, byte, filter), filter ``bias``, and the output layer."""

    tables: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: float

    @staticmethod
    def initial(seed: int = 7) -> QualityModel:
        rng = np.random.default_rng(seed)
        return QualityModel(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
                            np.zeros(FILTERS, np.float32), rng.normal(0, 0.3, FILTERS).astype(np.float32), 1.0)

    def responses(self, codes: np.ndarray) -> np.ndarray:
        """Filter responses at every place of a byte array, negative ones as 0."""
        n = len(codes) - WIDTH + 1
        total = np.take(self.tables[0], codes[:n], axis=0)
        for j in range(1, WIDTH):
            total += np.take(self.tables[j], codes[j:j + n], axis=0)
        total += self.bias
        return np.maximum(total, 0, out=total)

    def strongest(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's largest chunk average, that chunk's start, and the padded bytes."""
        raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        halves = max(2, -(-len(raw) // HALF_CHUNK))
        codes = np.zeros(halves * HALF_CHUNK + WIDTH - 1, np.uint8)
        codes[:len(raw)] = raw
        sums = []
        for at in range(0, halves * HALF_CHUNK, SEGMENT_BYTES):
            part = self.responses(codes[at:min(at + SEGMENT_BYTES, halves * HALF_CHUNK) + WIDTH - 1])
            sums.append(part.reshape(-1, HALF_CHUNK, FILTERS).sum(axis=1))
        halves_sum = np.concatenate(sums)
        chunks = (halves_sum[1:] + halves_sum[:-1]) / (2 * HALF_CHUNK)
        best = chunks.argmax(axis=0)
        return chunks[best, np.arange(FILTERS)], best * HALF_CHUNK, codes

    def score(self, text: str) -> float:
        pooled = self.strongest(text)[0]
        return float(1 / (1 + np.exp(-(pooled @ self.output + self.offset))))


def fit_quality(texts: list[str], good: list[int], epochs: int = 12, batch: int = 32, rate: float = 0.01,
                seed: int = 7) -> QualityModel:
    """Fit on labelled texts (1 good, 0 poor) with Adam. Only a filter's strongest chunk
    learns from a text. Without any rows the model scores every text alike."""
    model = QualityModel.initial(seed)
    rng = np.random.default_rng(seed)
    names = ("tables", "bias", "output")
    state = {k: [np.zeros_like(getattr(model, k)), np.zeros_like(getattr(model, k))] for k in names}
    offset_state = [0.0, 0.0]
    filters = np.arange(FILTERS)
    places = np.arange(2 * HALF_CHUNK)
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        pace = rate * (1 - 0.9 * epoch / epochs)
        for start in range(0, len(order), batch):
            step += 1
            chosen = order[start:start + batch]
            gradient = {k: np.zeros_like(getattr(model, k)) for k in names}
            offset_gradient = 0.0
            for i in chosen:
                pooled, best, codes = model.strongest(texts[i])
                error = (1 / (1 + np.exp(-(pooled @ model.output + model.offset))) - good[i]) / len(chosen)
                gradient["output"] += error * pooled
                offset_gradient += error
                at = best[:, None] + places
                active = sum(model.tables[j][codes[at + j], filters[:, None]] for j in range(WIDTH)) + model.bias[:, None] > 0
                share = active * (error * model.output / (2 * HALF_CHUNK))[:, None]
                gradient["bias"] += share.sum(axis=1)
                for j in range(WIDTH):
                    cell = codes[at + j].astype(np.int64) * FILTERS + filters[:, None]
                    gradient["tables"][j] += np.bincount(cell.ravel(), share.ravel(), 256 * FILTERS).reshape(256, FILTERS)
            for k in names:
                first, second = state[k]
                first += 0.1 * (gradient[k] - first)
                second += 0.01 * (gradient[k] ** 2 - second)
                move = pace * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)
                setattr(model, k, (getattr(model, k) - move).astype(np.float32))
            offset_state = [0.9 * offset_state[0] + 0.1 * offset_gradient, 0.99 * offset_state[1] + 0.01 * offset_gradient ** 2]
            model.offset -= pace * (offset_state[0] / (1 - 0.9 ** step)) / (np.sqrt(offset_state[1] / (1 - 0.99 ** step)) + 1e-7)
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``row_id, row_hash, score`` (0 to 1, higher is better).

    The whole text counts. Null and empty texts are scored as a blank chunk.
    """
    common.text_batches(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column(2)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), scores],
                                             names=["row_id", "row_hash", "score"])

    return common.keyed_texts(docs, id_col, text_col).mapInArrow(run, f"row_id {id_type}, row_hash long, score double")


def is_held_out(id_column):
    """Rows kept from training, so that scores can be judged on them."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, tables_dir: str, limit: int = TRAINING_ROWS) -> DataFrame:
    """Every stored document's quality, learned from the labels of rows not held out."""
    docs = common.read_table(spark, tables_dir, "documents")
    labels = common.read_table(spark, tables_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    rows = common.labelled_texts(docs, labels, "quality", limit)
    model = fit_quality([r.text for r in rows], [r.label for r in rows])
    return score_quality(docs, model).select(
        F.col("row_id").alias("doc_id"), is_held_out(F.col("row_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))
