"""Phrase mining against a direct count of all word sequences. The texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from emberlake.llm import common, phrases

LOWER = str.maketrans(common.UPPER, common.LOWER)


def counted_by_hand(rows):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts, totals


def phrases_by_hand(rows, least, top):
    counts, totals = counted_by_hand(rows)
    result = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            longer = max((b for q, b in candidates.items() if len(q) > len(p)
                          and any(q[i:i + len(p)] == p for i in range(len(q)))), default=0)
            if 100 * longer < 80 * a:
                score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s)
                   for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    stock = ["red", "Fire", "line", "é", "日本", "of", "the", "'s", "rare\x00", "x" * 300]
    rows = []
    for _ in range(300):
        words = [rng.choice(stock[:rng.randint(2, len(stock))]) + rng.choice(["", "", "", ",", ".", "\n", "\t"]) for _ in range(rng.randint(1, 40))]
        rows.append((rng.choice(["en", "en", "fr", None, "", "und"]), rng.choice([" ", "  "]).join(words)))
    return [*rows, *[rows[0]] * 40, ("en", None), ("en", ""), (None, None), ("de", "too few words"), ("en", "fire line " * 30_000)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, doc long, size string").repartition(3)


# With few bits kept, many different sequences share a fingerprint.
@pytest.mark.parametrize("mask", [(1 << 64) - 1, 0xFF])
def test_frequent_phrases(spark, rows, mask):
    counts, totals = counted_by_hand(rows)
    want = {(lang, " ".join(p), len(p), a) for lang, c in counts.items() for p, a in c.items() if a >= 10}
    want |= {(lang, "", 0, n) for lang, n in totals.items() if n >= 10}
    got = phrases.frequent_phrases(frame(spark, rows), min_count=10, print_mask=mask).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_collocations(spark, rows):
    got = phrases.collocations(frame(spark, rows), min_count=12, top=25).collect()
    assert sorted(map(tuple, got)) == phrases_by_hand(rows, 12, 25) and {r.lang for r in got} == {"en", "fr", "und", ""}


def test_long_texts_are_hashed_in_parts(spark, monkeypatch, rows):
    want = sorted(phrases_by_hand(rows, 12, 25))
    monkeypatch.setattr(phrases, "_PART_BYTES", 50)
    parts = list(phrases._parts(b"one two. three" * 20))
    assert len(parts) > 3 and b"".join(parts) == b"one two. three" * 20 and all(p.endswith(b".") for p in parts[:-1])
    assert sorted(map(tuple, phrases.collocations(frame(spark, rows), min_count=12, top=25).collect())) == want


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(frame(spark, []).coalesce(1)).count() == 0
