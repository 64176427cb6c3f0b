"""Fixed phrases of a corpus, found by counting word sequences through fingerprints.

Each text is hashed once, byte by byte, into running sums of a polynomial; the fingerprint
of any word sequence is then a difference of two sums (Rabin-Karp). Tasks count equal
fingerprints and pass on, for each, its count and a pointer to a text that has it. Only
frequent ones are looked up in their texts, so rare sequences never become strings.

A fingerprint is taken modulo 2^64. A second one, modulo a prime, travels with it: where
sequences share the first but not the second, both texts are looked up and counted apart.

A sequence can only be frequent if both sequences one word shorter are. Each length is
therefore screened with a bitmap of the frequent sequences before it. Its size is fixed; where it
fills up, more rare sequences are counted and the result stays the same.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.llm import common
from emberlake.llm.counters import counters_above, read_bits

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
# A phrase goes if a longer one accounts for this share of its occurrences, in percent.
ABSORBED_PERCENT = 80
UNKNOWN_LANGUAGE = "und"

SCREEN_BITS = 1 << 26

_BASE = 0x9E3779B97F4A7C15
_PRIME = (1 << 31) - 1
_PRIME_BASE = 1_103_515_245

# Texts are hashed in parts of about this many bytes, and counted in groups of sequences.
_PART_BYTES = 1 << 17
_GROUP_ROWS = 2_000_000
_BATCH_ROWS = 200_000

_BREAK = re.compile(rb"[.,;:!?\x0A-\x0D]")
_WORD, _SPACE, _STOP = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _SPACE
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _STOP
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_COUNTED = "print long, check int, times long, doc long"
# The check value of rows that count all words of a language.
_ALL_WORDS = -1


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Powers of both bases and of their inverses."""
    def wrapping(base: int) -> np.ndarray:
        steps = np.full(size, base % (1 << 64), np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    def modular(base: int) -> np.ndarray:
        found = np.ones(1, np.uint64)
        while len(found) < size:
            found = np.concatenate([found, found * np.uint64(pow(base, len(found), _PRIME)) % np.uint64(_PRIME)])
        return found[:size]

    return (wrapping(_BASE), wrapping(pow(_BASE, -1, 1 << 64)),
            modular(_PRIME_BASE), modular(pow(_PRIME_BASE, -1, _PRIME)))


class HashedWords:
    """The words of some bytes, and fingerprints of the sequences they form."""

    def __init__(self, data: bytes):
        raw = np.frombuffer(data, np.uint8)
        kinds = _KINDS[raw]
        is_word = np.concatenate([[False], kinds == _WORD, [False]])
        edges = np.flatnonzero(is_word[1:] != is_word[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.pieces = np.searchsorted(np.flatnonzero(kinds == _STOP), self.starts)
        # Words in lower case, each with one space after it, whatever stood between them.
        kept = is_word[1:-1] | is_word[:-2]
        joined = np.where(kinds[kept] == _WORD, _LOWER[raw[kept]], 32).astype(np.uint64) + np.uint64(1)
        if len(self.ends) and self.ends[-1] == len(raw):
            joined = np.append(joined, np.uint64(33))
        self.places = np.concatenate([[0], np.cumsum(self.ends - self.starts + 1)])
        self.powers = _powers(1 << max(18, len(joined).bit_length()))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(joined * self.powers[0][:len(joined)])])
        terms = joined * self.powers[2][:len(joined)]
        if len(joined) >= 1 << 24:
            # Only here could the sum of the terms themselves pass 64 bits.
            terms %= np.uint64(_PRIME)
        self.prime_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])

    def __len__(self) -> int:
        return len(self.starts)

    def sequences(self, size: int) -> np.ndarray:
        """The first words of all sequences of ``size`` words within one piece."""
        last = max(0, len(self) - size + 1)
        return np.flatnonzero(self.pieces[:last] == self.pieces[size - 1:size - 1 + last])

    def prints(self, first: np.ndarray, size: int) -> np.ndarray:
        start, end = self.places[first], self.places[first + size] - 1
        return (self.sums[end] - self.sums[start]) * self.powers[1][start]

    def checks(self, first: np.ndarray, size: int) -> np.ndarray:
        start, end = self.places[first], self.places[first + size] - 1
        prime = np.uint64(_PRIME)
        return ((self.prime_sums[end] - self.prime_sums[start]) % prime * self.powers[3][start] % prime).astype(np.int32)


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in parts that end where no word sequence goes on."""
    at = 0
    while len(text) - at > _PART_BYTES and (found := _BREAK.search(text, at + _PART_BYTES)):
        yield text[at:found.end()]
        at = found.end()
    yield text[at:]


def _screen_slots(prints: np.ndarray) -> np.ndarray:
    """The bit that stands for each fingerprint."""
    mixed = prints * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - SCREEN_BITS.bit_length() + 1)).astype(np.int64)


def _rows(prints, checks, times, docs) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(prints, pa.int64()), pa.array(checks, pa.int32()), pa.array(times, pa.int64()), pa.array(docs, pa.int64())],
        names=["print", "check", "times", "doc"])


def _counted(found: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Sequences, as (prints, checks, docs) arrays, to one row per different one."""
    prints, checks, docs = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(prints)
    prints, checks = prints[order], checks[order]
    new = np.flatnonzero(np.append(len(order) > 0, (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])))
    times = np.diff(np.append(new, len(order)))
    for i in range(0, len(new), _BATCH_ROWS):
        some = new[i:i + _BATCH_ROWS]
        yield _rows(prints[some].view(np.int64), checks[some], times[i:i + _BATCH_ROWS], docs[order[some]])


def _counts(size: int, screen, print_mask: int):
    """Rows (language, doc, text), both as hashes, to counted sequences of ``size`` words.

    Only sequences are counted of which both sequences one word shorter are in the
    ``screen``. Single words have none; with them, the words of each language are counted.
    """
    mask = np.uint64(print_mask)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, totals = [], 0, {}
        parts, length = [], 0

        def hashed() -> None:
            """Count the sequences of the texts that wait, all hashed together."""
            nonlocal parts, length, waiting
            langs, docs, texts = zip(*parts)
            parts, length = [], 0
            words = HashedWords(b"\n".join(texts))
            ends = np.cumsum([len(t) + 1 for t in texts])
            own = np.searchsorted(ends, words.starts, side="right")
            salts, docs = np.array(langs, np.int64).view(np.uint64), np.array(docs, np.int64)
            first = words.sequences(size)
            if screen is None:
                for lang, doc, number in zip(langs, docs, np.bincount(own, minlength=len(docs)).tolist()):
                    totals[lang] = (totals.get(lang, (0,))[0] + number, doc)
            else:
                shorter = np.arange(max(0, len(words) - size + 2))
                known = read_bits(screen.value, _screen_slots(words.prints(shorter, size - 1) + salts[own[shorter]] & mask))
                first = first[known[first] & known[first + 1]]
            held.append((words.prints(first, size) + salts[own[first]] & mask, words.checks(first, size), docs[own[first]]))
            waiting += len(first)

        for batch in batches:
            for lang, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                for part in _parts(text.encode()):
                    parts.append((lang, doc, part))
                    length += len(part)
                    if length > _PART_BYTES:
                        hashed()
                    if waiting > _GROUP_ROWS:
                        yield from _counted(held)
                        held, waiting = [], 0
        if parts:
            hashed()
        if held:
            yield from _counted(held)
        if totals:
            numbers, docs = zip(*totals.values())
            yield _rows(list(totals), [_ALL_WORDS] * len(totals), numbers, docs)
    return run


def _looked_up(print_mask: int):
    """Rows (language, its hash, text, found) to the phrases whose fingerprints were found."""
    mask = np.uint64(print_mask)

    def phrases(salt: int, data: bytes, found: list) -> Iterator[tuple[str, int, int]]:
        wanted = defaultdict(dict)
        for row in found:
            if row["check"] == _ALL_WORDS:
                yield "", 0, row["times"]
            else:
                wanted[row["size"]][row["print"], row["check"]] = row["times"]
        for part in _parts(data) if wanted else ():
            words = HashedWords(part)
            for size, times in wanted.items():
                first = words.sequences(size)
                prints = (words.prints(first, size) + np.int64(salt).view(np.uint64) & mask).view(np.int64)
                some = np.flatnonzero(np.isin(prints, np.array([p for p, _ in times], np.int64)))
                for i, key in zip(first[some].tolist(), zip(prints[some].tolist(), words.checks(first[some], size).tolist())):
                    if (number := times.pop(key, None)) is not None:
                        text = b" ".join(part[a:b] for a, b in zip(words.starts[i:i + size], words.ends[i:i + size]))
                        yield text.translate(_LOWER.tobytes()).decode(), size, number

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, *phrase) for lang, salt, text, found in zip(*(c.to_pylist() for c in batch.columns))
                    for phrase in phrases(salt, text.encode(), found)]
            lang, phrase, size, times = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(phrase, pa.string()), pa.array(size, pa.int32()), pa.array(times, pa.int64())],
                names=["lang", "phrase", "size", "times"])
    return run


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, lang_col: str = "lang",
                     text_col: str = "text", print_mask: int = (1 << 64) - 1) -> DataFrame:
    """``lang, phrase, size, times``: word sequences that occur at least ``min_count`` times.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; sequences stay within
    the pieces, overlapping ones all count. Size 0, with an empty phrase, counts all words
    of a language. A missing language is ``und``; null and empty texts have no words;
    repeated rows count as often as they occur; an empty table gives no rows.
    ``print_mask`` keeps only some bits of the fingerprints.
    """
    spark = docs.sparkSession
    common.text_batches(spark)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.xxhash64(lang, text).alias("doc"), text.alias("text"))
    found, screen = None, None
    for size in range(1, max_words + 1):
        counted = (texts.select("salt", "doc", "text").mapInArrow(_counts(size, screen, print_mask), _COUNTED)
                   .groupBy("print", "check").agg(F.sum("times").alias("times"), F.min("doc").alias("doc"))
                   .filter(F.col("times") >= min_count))
        level = common.stage(counted.withColumn("size", F.lit(size)), "frequent-sequences")
        found = level if found is None else found.unionByName(level)
        if size < max_words:
            known = counters_above(level.select("print"), lambda batch: _screen_slots(batch.column(0).to_numpy().view(np.uint64)),
                                   SCREEN_BITS, 0)
            screen = spark.sparkContext.broadcast(known)
    # A text is named for at most all of its own sequences.
    places = found.groupBy("doc").agg(F.collect_list(F.struct("size", "print", "check", "times")).alias("found"))
    return common.stage(texts.join(places, "doc").dropDuplicates(["doc"]).select("lang", "salt", "text", "found")
                        .mapInArrow(_looked_up(print_mask), "lang string, phrase string, size int, times long"), "phrases")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Each language's phrases whose words belong together: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all
    words of the language. ``score`` is twice the share of the parts' occurrences that the
    phrase makes up, in millionths. Phrases that mostly occur inside a longer one are left
    out. At most ``top`` rows per language, best first.
    """
    found = frequent_phrases(docs, min_count, max_words, lang_col, text_col)
    words = F.split("phrase", " ")
    candidates = found.filter("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"), words.alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    heads = found.select("lang", F.col("phrase").alias("head"), F.col("times").alias("l"))
    tails = found.select("lang", F.col("phrase").alias("tail"), F.col("times").alias("r"))
    score = F.expr("CAST((2000000 * CAST(a AS DECIMAL(20,0))) DIV (CAST(l AS DECIMAL(20,0)) + r) AS LONG)")
    weakest = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
               .groupBy("lang", "phrase").agg(F.min("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    within = candidates.filter("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1))) \
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1))) \
        .select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    absorbed = F.expr(f"100 * CAST(longer AS DECIMAL(20,0)) >= {ABSORBED_PERCENT} * CAST(a AS DECIMAL(20,0))")
    kept = weakest.join(within, ["lang", "phrase"], "left").filter(~F.coalesce(absorbed, F.lit(False)))
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    total = found.filter("size = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                                             "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language of the stored documents."""
    return collocations(common.read_table(spark, tables_dir, "documents"))
