"""Toxicity severity by ordinal regression.

A cumulative-link model orders texts by severity: one weight per text feature, shared by
all grades, and a rising threshold per grade. Features are the presence of words and of
word stems (a word's first four and five letters), which also catch inflected forms. The
result is the expected severity.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import common

# Labelled rows fitted on, at most; chosen by a hash of the id.
TRAINING_ROWS = 6000

GRADES = 3
STEMS = (4, 5)
MIN_DOCUMENTS = 3
MIN_TOXIC_SHARE = 0.02
MIN_Z = 6.0
MIN_LOG_ODDS = 3.0

# Texts that are toxic with at least this probability count as toxic.
TOXIC_CHANCE = 0.5

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ASCII_LOWER = str.maketrans(common.UPPER, common.LOWER)


def features(text: str) -> set[str]:
    words = set(_WORD.findall(text.translate(_ASCII_LOWER)))
    return words.union(*({w[:n] + "*" for w in words} for n in STEMS))


@dataclass
class SeverityModel:
    """``weights`` by feature and the grades' rising ``thresholds``."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def __post_init__(self):
        self._words = {f for f in self.weights if not f.endswith("*")}
        self._stems = {n: {f[:-1] for f in self.weights if f.endswith("*") and len(f) <= n + 1} for n in STEMS}

    def reach(self, text: str) -> np.ndarray:
        """The probability of reaching each grade from 1 on."""
        words = set(_WORD.findall(text.translate(_ASCII_LOWER)))
        found = words & self._words
        for n, stems in self._stems.items():
            found |= {s + "*" for s in {w[:n] for w in words} & stems}
        return 1 / (1 + np.exp(self.thresholds - sum(self.weights[f] for f in sorted(found))))


def severity_grades(shares: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to ``GRADES``: clean texts are 0, toxic ones are ranked by how large a share
    of their words is tied to toxic texts, in parts of equal size."""
    grades = np.zeros(len(toxic), int)
    rows = np.flatnonzero(toxic)
    order = rows[np.argsort(shares[rows], kind="stable")]
    grades[order] = 1 + np.arange(len(order)) * GRADES // max(1, len(order))
    return grades


def longest_line(text: str) -> str:
    """What copies of a text share; copies of a toxic one would make all its words look toxic."""
    return max(text.split("\n"), key=len)


def least_documents(toxic_rows: int) -> float:
    """In how many toxic texts a feature must occur to count."""
    return max(MIN_DOCUMENTS, MIN_TOXIC_SHARE * toxic_rows)


def tied_features(counts: Iterable[tuple[str, int, int]], n1: int, n0: int) -> dict[str, float]:
    """Features tied to toxic texts, with how strongly; ``counts`` are (feature, toxic, clean texts)."""
    odds = {}
    for feature, a, b in sorted(counts):
        if a >= least_documents(n1):
            p = (a + b) / (n1 + n0)
            z = (a / n1 - b / n0) / np.sqrt(max(p * (1 - p), 1e-9) * (1 / n1 + 1 / n0))
            tie = float(np.log((a + 0.5) / (n1 + 1)) - np.log((b + 0.5) / (n0 + 1)))
            if z >= MIN_Z and tie >= MIN_LOG_ODDS:
                odds[feature] = tie
    return odds


def constant_model(toxic: bool) -> SeverityModel:
    return SeverityModel({}, np.full(GRADES, -20.0 if toxic else 20.0))


def fit_severity(texts: list[str], toxic: list[int]) -> SeverityModel:
    """Fit on a few labelled texts (1 toxic, 0 not) at hand; see ``fit_weights``."""
    first = {(longest_line(t), y): i for i, (t, y) in reversed(list(enumerate(zip(texts, toxic))))}
    rows = sorted(first.values())
    marked = np.array([toxic[i] for i in rows], bool)
    n1, n0 = int(marked.sum()), int((~marked).sum())
    if not n1 or not n0:
        return constant_model(bool(n1))
    found = [features(texts[i]) for i in rows]
    hot, cold = Counter(), Counter()
    for f, m in zip(found, marked):
        (hot if m else cold).update(f)
    odds = tied_features(((f, a, cold[f]) for f, a in hot.items()), n1, n0)
    return fit_weights([sorted(f & odds.keys()) for f in found], [1 + texts[i].count(" ") for i in rows], marked, odds)


def fit_weights(found: list[list[str]], lengths: list[int], marked: np.ndarray, odds: dict[str, float], steps: int = 400,
                rate: float = 0.05, penalty: float = 0.05) -> SeverityModel:
    """The model of texts given by their features among ``odds`` and their numbers of words.

    Toxic and clean texts weigh the same in all. Only features tied to toxic texts count,
    and none counts against toxicity, so a long clean text around an insult does not hide
    it."""
    n1, n0 = int(marked.sum()), int((~marked).sum())
    names = list(odds)
    index = {f: i for i, f in enumerate(names)}
    grades = severity_grades(np.array([len(f) for f in found]) / np.array(lengths), marked)
    pairs = [(r, index[f]) for r, fs in enumerate(found) for f in fs]
    rows, columns = np.array(pairs, int).reshape(-1, 2).T
    n, width = len(found), len(names)

    # A feature starts at, and is held near, what it says taken alone.
    prior = np.array(list(odds.values()))
    weights, thresholds = prior.copy(), np.linspace(1.0, 3.0, GRADES)
    state = [np.zeros(width + GRADES) for _ in range(2)]
    at = np.arange(n)
    share = np.where(marked, 0.5 / n1, 0.5 / n0)
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[columns], n)
        reach = np.ones((n, GRADES + 2))
        reach[:, 1:-1] = 1 / (1 + np.exp(thresholds - score[:, None]))
        reach[:, -1] = 0
        low, high = reach[at, grades], reach[at, grades + 1]
        slope = low + high - 1
        chance = np.maximum(low - high, 1e-9)
        raised = np.zeros((n, GRADES + 2))
        raised[at, grades] += low * (1 - low) / chance
        raised[at, grades + 1] -= high * (1 - high) / chance
        gradient = np.concatenate([np.bincount(columns, (share * slope)[rows], width) + penalty * (weights - prior),
                                   share @ raised[:, 1:-1]])
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient ** 2
        move = rate * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, thresholds = np.maximum(weights - move[:width], 0), np.maximum.accumulate(thresholds - move[width:])
    return SeverityModel(dict(zip(names, weights.tolist())), thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``row_id, row_hash, severity, toxic_chance``.

    ``severity`` is the expected grade, ``toxic_chance`` the probability of any grade
    above 0. Null and empty texts have no features and score as the thresholds alone.
    """
    common.text_batches(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = np.array([model.reach(t.as_py()) for t in batch.column(2)]).reshape(-1, GRADES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(reach.sum(axis=1)), pa.array(reach[:, 0])],
                names=["row_id", "row_hash", "severity", "toxic_chance"])

    return common.keyed_texts(docs, id_col, text_col).mapInArrow(
        run, f"row_id {id_type}, row_hash long, severity double, toxic_chance double")


def without_toxic(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text the model does not call toxic."""
    common.text_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.names.index(text_col)).to_pylist()
            yield batch.filter(pa.array([model.reach(t or "")[0] < TOXIC_CHANCE for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text, label) to (doc_id, label, line, words, features)."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        lines = [hashlib.sha256(longest_line(t).encode()).hexdigest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(lines, pa.string()), pa.array([1 + t.count(" ") for t in texts], pa.int64()),
             pa.array([list(features(t)) for t in texts], pa.list_(pa.string()))],
            names=["doc_id", "label", "line", "words", "features"])


def fit_labelled(labelled: DataFrame) -> SeverityModel:
    """Fit on labelled texts (``doc_id, text, label``), which stay on the executors.

    Spark counts their features. The driver gets the features that enough toxic texts
    share, whose number the texts' length does not raise without bound, and per text only
    those that the model uses.
    """
    rows = common.stage(labelled.select("doc_id", "text", F.col("label").cast("int").alias("label")).mapInArrow(
        _labelled_features, f"doc_id {labelled.schema['doc_id'].dataType.simpleString()}, label int, line string, words long, "
                            "features array<string>"), "labelled-features")
    rows = rows.join(rows.groupBy("line", "label").agg(F.min("doc_id").alias("doc_id")), ["line", "label", "doc_id"], "left_semi")
    rows = rows.dropDuplicates(["line", "label", "doc_id"])
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    if not n1 or not n0:
        return constant_model(bool(n1))
    counts = (rows.select("label", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
              .filter(F.col("toxic") >= least_documents(n1)))
    odds = tied_features(map(tuple, counts.collect()), n1, n0)
    used = F.array(*[F.lit(f) for f in odds]).cast("array<string>")
    found = rows.select("doc_id", "label", "words", F.array_sort(F.array_intersect("features", used)).alias("found")) \
        .orderBy("doc_id", "label").collect()
    return fit_weights([r.found for r in found], [r.words for r in found], np.array([r.label for r in found], bool), odds)


def stored_label_model(spark: SparkSession, tables_dir: str, limit: int = TRAINING_ROWS) -> SeverityModel:
    """A model fitted on at most ``limit`` of the stored labels."""
    return fit_labelled(common.labelled_rows(common.read_table(spark, tables_dir, "documents"),
                                             common.read_table(spark, tables_dir, "labels"), "toxic", limit))


def is_toxic() -> Column:
    return F.col("toxic_chance") >= TOXIC_CHANCE


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with its expected severity and whether it is toxic."""
    scored = score_severity(common.read_table(spark, tables_dir, "documents"), stored_label_model(spark, tables_dir))
    return scored.select(F.col("row_id").alias("doc_id"), "severity", "toxic_chance",
                         is_toxic().alias("toxic"))
