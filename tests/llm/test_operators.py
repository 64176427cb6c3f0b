"""The text operators against brute-force versions, on small rows with odd values.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.fs
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from emberlake.llm import (common, decontaminate, exact_dedup, license_scan, line_dedup, packing, quality, simhash,
                           token_records, tokens, toxicity, warc)
from tests.conftest import assert_same_rows

SCHEMA = "doc_id long, text string, row_id string, words int, score double"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(common.UPPER, common.LOWER)


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def prose(rng, n, letters="abcdefghé"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Texts with copies, near copies, odd white space, nulls, repeated rows and ids."""
    rng = random.Random(5)
    base = [prose(rng, rng.randint(1, 90)) for _ in range(40)]
    rows = [*base, *base[:5], None, "", None, " ", "\n\n", "ÉCOLE École KK", "a\tb", "a  b", "a b", "end <|endoftext|> start", "x" * 70_000,
            prose(rng, 9000)]
    for text in base[5:15]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        rows.append(" ".join(words))
    rows.append(f"{base[20]}\nReleased under the MIT License.\n{base[21]} GNU General  Public-License, mit license mit license")
    numbered = list(enumerate(rows))
    return [*numbered, numbered[3], numbered[3], (7, "another text under a repeated id"), (None, base[2]), (None, None)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "other", 1, 0.5) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture
def many_partitions(spark):
    """Keep even small tables in several shuffle partitions."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_exact_groups(spark, texts, many_partitions):
    got = exact_dedup.exact_groups(frame(spark, texts)).collect()
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = Counter()
    for body, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), hashlib.sha256(body.encode()).hexdigest()) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter({hashlib.sha256(b.encode()).hexdigest(): 1 for b in groups})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_exact_group_over_many_partitions(spark, many_partitions):
    rows = [(i, "same text" if i % 3 else f"text {i}") for i in range(900)]
    got = exact_dedup.exact_groups(frame(spark, rows)).filter("group_size > 1").collect()
    assert {(r.keep_id, r.group_size) for r in got} == {(1, 600)} and len(got) == 600 and sum(r.kept for r in got) == 1


def test_exact_groups_with_a_common_head(spark, many_partitions):
    """Long texts that differ only at their end, in many copies spread over partitions."""
    head = "the same opening " * 500
    rows = [(i, head + "abcde"[i % 5] + "  " * (i % 2)) for i in range(600)]
    got = exact_dedup.exact_groups(frame(spark, rows)).collect()
    want = {i: min(j for j, t in rows[:10] if t.replace("  ", " ") == rows[i][1].replace("  ", " ")) for i in range(600)}
    assert {r.doc_id: r.keep_id for r in got} == want
    assert {r.group_size for r in got} == {60} and sum(r.kept for r in got) == 10


def test_document_copies_equal_grouping(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small_dir}/documents.parquet')")
    assert assert_same_rows(exact_dedup.document_copies(spark, small_dir), con, exact_dedup.DOCUMENT_COPIES_SQL)


def fingerprint_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(prints):
    label = {p: p for p in prints}

    def root(p):
        while label[p] != p:
            p = label[p]
        return p

    for a, b in itertools.combinations(label, 2):
        if (a ^ b).bit_count() <= 3:
            label[root(a)] = root(b)
    return {p: root(p) for p in prints}


def test_near_duplicates(spark, texts):
    rows = [r for r in texts if r[1] is None or len(r[1]) < 5000]
    got = simhash.near_duplicates(frame(spark, rows)).collect()
    prints = {(i, t or ""): fingerprint_by_hand(t) for i, t in rows}
    root = components_by_hand(set(prints.values()))
    least = {}
    for (i, _), p in prints.items():
        if i is not None:
            least[root[p]] = min(i, least.get(root[p], i))
    want = Counter((i, fingerprint_by_hand(t), least[root[fingerprint_by_hand(t)]]) for i, t in rows)
    assert Counter((r.row_id, r.print % (1 << 64), r.component_id) for r in got) == want
    assert {r.component_id for r in got if r.kept} == set(least.values())


def test_one_row_of_each_near_duplicate_group_stays(spark, texts):
    rows = [r for r in texts if r[1] is None or len(r[1]) < 5000]
    rows += [(None, "no id, three times")] * 3 + [(None, ""), (None, None)]
    got = corpus_pipeline.drop_near_duplicates(spark, frame(spark, rows), "")
    assert got.columns == ["doc_id", "text", "row_id", "words", "score"]
    root = components_by_hand({fingerprint_by_hand(t) for _, t in rows})
    assert Counter(root[fingerprint_by_hand(r.text)] for r in got.collect()) == Counter(set(root.values()))


@pytest.mark.parametrize("crowded", [4096, 3])
def test_close_fingerprints_lose_no_pair(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(120):
        p = rng.choice(sorted(prints))
        for _ in range(rng.randint(1, 4)):
            p ^= 1 << rng.randrange(64)
        prints.add(p)
    signed = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    got = {frozenset((r.node % (1 << 64), r.other % (1 << 64))) for r in simhash.close_fingerprints(signed).collect()}
    assert got == {frozenset(c) for c in itertools.combinations(prints, 2) if (c[0] ^ c[1]).bit_count() <= 3}


def test_benchmark_overlap(spark, texts):
    rng = random.Random(3)
    long_item, short_item = prose(rng, 40), "only five words in here"
    items = [(1, long_item), (2, short_item), (3, None), (4, ""), (5, texts[20][1]), (5, texts[20][1]), (6, "abc abc " * 10)]
    parts = long_item.split(" ")
    docs = [*texts, (901, "before " + " ".join(parts[5:18]) + " after"), (902, " ".join(parts[5:17]) + " no"),
            (903, f"{short_item}! {short_item.upper()}"), (904, "abc " * 30), (905, " ".join(parts[3:30] + ["gap"] + parts[8:25]))]
    got = decontaminate.benchmark_overlap(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    want = Counter()
    for i, t in docs:
        words, hit, found = words_of(t), set(), set()
        for item, item_text in items:
            own = words_of(item_text)
            n = min(13, len(own))
            spans = {tuple(own[j:j + n]) for j in range(len(own) - n + 1)} if n else set()
            for j in range(len(words) - n + 1 if n else 0):
                if tuple(words[j:j + n]) in spans:
                    hit.update(range(j, j + n))
                    found.add(item)
        want[i, len(words), len(hit), tuple(sorted(found))] += 1
    assert Counter((r.row_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in got.collect()) == want


def test_license_phrases_and_notices(spark, texts):
    notice = dict(license_scan.NOTICES)["bsd"].split(" ")
    rows = [*texts, (900, " ".join(notice[:9] + ["also"] + notice[9:])), (901, " ".join(notice[:5])), (902, "All rights reserved."),
            (903, "mit mit license license apache license")]
    spans = license_scan.license_spans(frame(spark, rows)).collect()
    want = set()
    for i, t in rows:
        words = words_of(t)
        for label, phrase in license_scan.PHRASES:
            n = len(phrase.split())
            want |= {(i, label, j) for j in range(len(words)) if words[j:j + n] == phrase.split()}
    assert {(r.row_id, r.label, r["first"]) for r in spans if r.base} == want and len(want) >= 6
    assert {(r.row_id, r.label, r["first"], r["last"]) for r in spans if not r.base and r.row_id >= 900} == {
        (900, "bsd", 0, len(notice)), (902, "reserved", 0, 2)}


def test_repeated_passages_leave_one_copy(spark):
    rng = random.Random(8)
    passage, other = prose(rng, 60), "\n".join(prose(rng, 20) for _ in range(4))
    lone = [prose(rng, 30) for _ in range(12)]
    rows = [(0, f"{lone[0]}\n{passage}\n{lone[1]}"), (1, f"{lone[2]}\n{other}\n{lone[3]}"),
            (2, f"{other}\n{lone[4]}\n{passage}\nshort line"), (3, f"{passage}\n{lone[5]}\n{other}\n{passage}"),
            (4, f"{lone[6]}\nshort line"), (5, passage), (6, None), (7, ""), (None, f"{lone[7]}\n{passage}")]
    got = {r.doc_id: r.text for r in line_dedup.without_repeats(frame(spark, rows)).collect()}
    assert got == {0: rows[0][1], 1: rows[1][1], 2: f"{lone[4]}\nshort line", 3: lone[5], 4: rows[4][1], 5: "", 6: None, 7: "",
                   None: lone[7]}


def test_every_line_of_a_repeated_passage_goes(spark):
    rng = random.Random(3)
    shared, tail = prose(rng, 60), prose(rng, 10)
    pool = [prose(rng, n) for n in (0, 4, 9, 17, 26, 33, 48, 55, 70)]
    rows = [(0, shared), (1, f"{shared}\n{tail}"), (2, f"{shared}\n{tail}"), (3, f"{tail}\n{shared}\n{tail}")]
    for i in range(4, 60):
        start = rng.randrange(len(pool))
        rows.append((i, "\n".join([*pool[start:start + rng.randint(1, 4)], *rng.choices(pool, k=rng.randint(0, 4))])))
    want, earlier = {}, set()
    for i, text in rows:
        lines = text.split("\n")
        runs = {(a, b): tuple(lines[a:b]) for a, b in itertools.combinations(range(len(lines) + 1), 2)
                if len(" ".join(lines[a:b]).split()) >= 50}
        cut = {n for (a, b), run in runs.items() if run in earlier for n in range(a, b)}
        want[i] = "\n".join(line for n, line in enumerate(lines) if n not in cut)
        earlier.update(runs.values())
    assert want[1] == tail and want[2] == ""
    assert {r.doc_id: r.text for r in line_dedup.without_repeats(frame(spark, rows)).collect()} == want


def test_repeated_rows_keep_a_passage_once(spark):
    rng = random.Random(6)
    first, second, third = (prose(rng, 60) for _ in range(3))
    rows = [(1, first), (2, f"{first}\n{second}\nend"), (2, f"{first}\n{second}\nend"), (None, third), (None, third),
            (None, third), (3, "short"), (3, "short"), (None, None), (None, None)]
    got = line_dedup.without_repeats(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(
        [(1, first), (2, f"{second}\nend"), (2, ""), (None, third), (None, ""), (None, ""), (3, "short"), (3, "short"),
         (None, None), (None, None)])


def test_line_dedup_keeps_columns_and_rows(spark, texts):
    got = line_dedup.without_repeats(frame(spark, texts))
    assert got.columns == ["doc_id", "text", "row_id", "words", "score"] and got.count() == len(texts)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name,spaces", [(token_records.WORD_TOKENIZER, False), (packing.BYTE_TOKENIZER, True)])
def test_pieces_encode_like_whole_texts(texts, name, spaces):
    odd = ["end <|endoftext|> start", "a<|endoftext|>b", "<|STARTOFTEXT|>", "it's  two spaces", " lead", "trail ", "a\nb\n\nc", "tab\there", "no break", "<|endoftext|> <|startoftext|>",
           "1234 5,6 !? don't", "a\x00b", "é É", "\n", "x \ny", "ΑΣ ΟΔΟΣ.", "😀 ok"]
    column = [t or "" for _, t in texts] + odd
    whole = Tokenizer.from_file(tokenizer_file(name))
    encoder = tokens.TextEncoder(tokenizer_file(name), spaces)
    for _ in range(2):
        ids, ends = encoder.encode(pa.array(column))
        for i, text in enumerate(column):
            assert ids[ends[i]:ends[i + 1]].tolist() == whole.encode(text, add_special_tokens=False).ids, text[:50]


def test_token_records_round_trip(spark, texts, tmp_path):
    folder = f"file://{tmp_path}/records"
    files = token_records.write_token_records(frame(spark, texts), folder, tokenizer_file(token_records.WORD_TOKENIZER))
    got = token_records.read_token_records(spark, folder, files).orderBy("start").collect()
    whole = Tokenizer.from_file(tokenizer_file(token_records.WORD_TOKENIZER))
    want = Counter()
    for i, t in texts:
        ids = np.array(whole.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        want[i, len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    assert [r.start for r in got] == list(itertools.accumulate([0] + [r.n_tokens for r in got]))[:-1]
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: (i is None, i or 0))
    first = files[0].file
    offsets = np.fromfile(tmp_path / "records" / first.replace(".tokens", ".index"), "<u8").tolist()
    assert len(offsets) == files[0].documents
    assert [i for i, _ in token_records.read_at(f"{folder}/{first}", offsets[::-1])] == ids[:len(offsets)][::-1]


def test_a_repeated_attempt_leaves_one_file(tmp_path, monkeypatch):
    assert common.write_once(str(tmp_path), "part", 1, iter([b"ab", b"c"])) == 3
    # Some file systems do not replace a file by renaming another.
    unwilling = type("Unwilling", (), {"__getattr__": lambda self, name: getattr(pa.fs.LocalFileSystem(), name)})()

    def move(source, target):
        raise OSError("target exists")

    unwilling.move = move
    monkeypatch.setattr(common, "open_folder", lambda uri: (unwilling, uri))
    assert common.write_once(str(tmp_path), "part", 2, iter([b"abc"])) == 3
    assert [p.name for p in tmp_path.iterdir()] == ["part"] and (tmp_path / "part").read_bytes() == b"abc"
    with pytest.raises(OSError):
        common.write_once(str(tmp_path), "other", 3, iter([b"abc"]))


def test_damaged_record_is_refused():
    data = bytearray(token_records.frame(b"some payload"))
    assert token_records.read_frame(io.BytesIO(data)) == b"some payload"
    for at in (0, 9, 14, len(data) - 1):
        damaged = bytearray(data)
        damaged[at] ^= 1
        with pytest.raises(ValueError):
            token_records.read_frame(io.BytesIO(damaged))


def test_packing(spark, texts):
    got = packing.pack_documents(frame(spark, texts), tokenizer_file(packing.BYTE_TOKENIZER)).collect()
    whole = Tokenizer.from_file(tokenizer_file(packing.BYTE_TOKENIZER))
    want = Counter()
    for i, t in texts:
        ids = np.array(whole.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        want.update((i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(itertools.pairwise(cuts)))
    assert Counter((r.row_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]
        assert sum(n for _, n in places) <= 2048


def test_packing_plan_is_tight():
    rng = random.Random(4)
    counts = Counter(min(2048, int(rng.lognormvariate(6.3, 0.9)) + 1) for _ in range(30_000))
    plan = packing.plan_sequences(counts)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 2048
        for n in lengths:
            used[n] += times
    assert used == counts
    assert sum(t for _, t in plan) <= 1.001 * sum(n * c for n, c in counts.items()) / 2048


def test_archives_round_trip(spark, tmp_path):
    long = "<html>é" + "page " * 40
    rows = [(5, "http://a/ b", long), (3, None, long), (3, None, long), (9, "u", long), (1, "u", None), (2, "u", ""), (4, "u", "short"),
            (6, "u", "short"), (7, "u\r\nX: y", long + "!"), (None, "u", long), (8, "u", "x" * 600_000)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")
    folder = f"file://{tmp_path}/archives"
    got = warc.read_archives(spark, folder, warc.write_archives(pages, folder)).collect()
    want = Counter()
    for i, _, html in rows:
        data = (html or "").encode()
        revisits = html == long and i != 3
        want[i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisits else "response", 3 if revisits else None] += 1
    assert Counter(map(tuple, got)) == want


def test_archive_reader_checks_digests():
    record = warc.build_record(1, "http://a", b"payload")
    assert [p for _, _, p in warc.read_records(io.BytesIO(record * 3))] == [b"payload"] * 3
    wrong = zlib.decompress(record, 31).replace(b"payload\r\n", b"Payload\r\n")
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    for data in (pack.compress(wrong) + pack.flush(), record[:-9]):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(data)))


def test_severity_orders_held_out_texts(spark):
    rng = random.Random(6)
    insults = ["dunderhead", "nincompoop", "blockheadish", "blockheaded"]

    def text(n):
        words = prose(rng, 60).split(" ")
        for _ in range(n):
            words[rng.randrange(60)] = rng.choice(insults)
        return " ".join(words)

    rows = [(text(n), int(n > 0)) for n in [0] * 300 + [1, 2, 4, 8] * 25]
    model = toxicity.fit_severity([t for t, _ in rows], [y for _, y in rows])
    held = [(i, text(n)) for i, n in enumerate([0] * 50 + [3] * 20)] + [(90, None), (91, ""), (None, "dunderhead")]
    got = {r.row_id: r for r in toxicity.score_severity(frame(spark, held), model).collect()}
    assert [i for i, r in got.items() if i is not None and r.toxic_chance >= 0.5] and all(
        (got[i].toxic_chance >= 0.5) == (50 <= i < 70) for i in got if i is not None)
    assert toxicity.fit_severity(["a"], [0]).reach("a")[0] < 0.01


def test_severity_fitted_in_spark_is_the_same(spark):
    rng = random.Random(2)
    insults = ["dunderhead", "nincompoop", "blockheaded"]
    rows = []
    for i in range(200):
        words = prose(rng, 30).split(" ")
        if i % 4 == 0:
            words[i % 30:i % 30] = rng.choices(insults, k=1 + i % 3)
        rows.append((i, " ".join(words) + "\n" * (i % 2), int(i % 4 == 0)))
    rows += [(200 + i, f"{text}\nmore", label) for i, text, label in rows[:40]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(3)
    here, there = toxicity.fit_severity([t for _, t, _ in rows], [y for _, _, y in rows]), toxicity.fit_labelled(labelled)
    assert here.weights.keys() >= set(insults) and here.weights == there.weights and (here.thresholds == there.thresholds).all()
    docs = spark.createDataFrame([(1, "a dunderhead", 1), (1, "a dunderhead", 1), (2, None, 2), (3, "fine", 3)],
                                 "doc_id long, text string, row_hash long")
    assert sorted(map(tuple, toxicity.without_toxic(docs, there).collect())) == [(2, None, 2), (3, "fine", 3)]
    assert not toxicity.fit_labelled(labelled.limit(0)).weights and not toxicity.fit_labelled(labelled.filter("label = 0")).weights


def test_quality_on_held_out_texts(spark):
    rng = random.Random(7)
    rows = [(prose(rng, 60).upper().replace(" ", "!! ") if k % 4 == 0 else prose(rng, 60), int(k % 4 != 0)) for k in range(400)]
    model = quality.fit_quality([t for t, _ in rows[:300]], [y for _, y in rows[:300]], epochs=6)
    held = [(i, t) for i, (t, _) in enumerate(rows[300:])] + [(500, None), (501, "")]
    got = {r.row_id: r.score for r in quality.score_quality(frame(spark, held), model).collect()}
    assert sum((got[i] >= 0.5) == bool(rows[300 + i][1]) for i in range(100)) >= 95
    assert got[500] == got[501] and 0 <= got[500] <= 1


def test_empty_tables(spark, tmp_path):
    none = frame(spark, []).coalesce(1)
    items = spark.createDataFrame([], "item_id long, text string")
    model = toxicity.fit_severity([], [])
    for result in (exact_dedup.exact_groups(none), simhash.near_duplicates(none), decontaminate.benchmark_overlap(none, items),
                   license_scan.license_spans(none), line_dedup.without_repeats(none), toxicity.score_severity(none, model),
                   quality.score_quality(none, quality.fit_quality([], [])),
                   packing.pack_documents(none, tokenizer_file(packing.BYTE_TOKENIZER))):
        assert result.count() == 0
    folder = f"file://{tmp_path}/empty"
    files = token_records.write_token_records(none, folder, tokenizer_file(token_records.WORD_TOKENIZER))
    assert token_records.read_token_records(spark, folder, files).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(spark, folder, warc.write_archives(pages, folder)).count() == 0
