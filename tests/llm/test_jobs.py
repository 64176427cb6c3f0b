"""The jobs over a tables folder, on tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash

from emberlake.llm import common, decontaminate, license_scan, quality, simhash, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(common.UPPER, common.LOWER)


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def documents(odd_dir):
    return pq.read_table(os.path.join(odd_dir, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()


def test_license_places(spark, odd_dir, documents):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    want = []
    for d in documents:
        words = words_of(d["text"])
        places = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i:i + len(phrase)]) == phrase]
        want.append((d["doc_id"], len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
                     ",".join(sorted({label for _, label in places}))))
    got = license_scan.document_licenses(spark, odd_dir).collect()
    assert sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == sorted(want)
    assert sum(w[2] for w in want) > 0
    for r in got:
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_contaminated_documents(spark, odd_dir, documents):
    windows = defaultdict(set)
    for item in pq.read_table(os.path.join(odd_dir, "benchmark.parquet")).to_pylist():
        words = words_of(item["text"])
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(str(item["item_id"]))
    lengths = sorted({len(w) for w in windows})
    want = []
    for d in documents:
        words, hit, items = words_of(d["text"]), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                found = windows.get(tuple(words[i:i + n]))
                if found:
                    hit.update(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want.append((d["doc_id"], len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words)))
    got = decontaminate.contaminated_documents(spark, odd_dir).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got) == sorted(want)
    assert any(w[5] for w in want) and any(w[2] and not w[5] for w in want)


def test_near_duplicate_groups(spark, odd_dir, documents):
    prints = {}
    for d in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", (d["text"] or "").translate(LOWER))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        ones = [0] * 64
        for s in shingles:
            h = xxhash.xxh64_intdigest(s.encode(), 42)
            for bit in range(64):
                ones[bit] += h >> bit & 1
        prints[d["doc_id"]] = sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(shingles))
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    got = simhash.document_near_duplicates(spark, odd_dir).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{prints[i]:016x}", root(i)) for i in ids}
    assert len(got) == len(documents) > len({root(i) for i in ids})


def test_quality_of_documents(spark, odd_dir, documents):
    got = {r.doc_id: r for r in quality.document_quality(spark, odd_dir).collect()}
    assert set(got) == {d["doc_id"] for d in documents}
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(os.path.join(odd_dir, "labels.parquet")).to_pylist()}
    good, poor = ([r.score for i, r in got.items() if r.held_out and labels.get(i) == q] for q in (1, 0))
    above = sum((a > b) + (a == b) / 2 for a in good for b in poor)
    assert good and poor and above / (len(good) * len(poor)) > 0.95


def test_severity_of_documents(spark, odd_dir, documents):
    got = toxicity.document_severity(spark, odd_dir).collect()
    assert sorted(r.doc_id for r in got) == sorted(d["doc_id"] for d in documents)
