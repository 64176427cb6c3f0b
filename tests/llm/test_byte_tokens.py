"""Byte-level BPE against encoding whole texts at once. The texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np

from emberlake.llm import byte_tokens


def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_tokens.MANY_LANGUAGE_RANKS)


def test_parts_encode_like_whole_texts():
    rng = random.Random(1)
    encoding = byte_tokens.load_encoding(rank_file())
    stock = ["a", "b", "'s", " ", "  ", "\n", "\t", " ", "\x1c", "\x85", "1", "22", "!", "é", "日", " ' ", "'re", "<|endoftext|>"]
    for _ in range(2000):
        text = "".join(rng.choices(stock, k=rng.randint(0, 60)))
        assert byte_tokens.encode_text(encoding, text, rng.randint(1, 12)).tolist() == encoding.encode_ordinary(text), text


def test_round_trip(spark):
    texts = [None, "", " ", "It's  odd\n\n text", "é日😀", "<|endoftext|>", "a" + " " * 400_000 + "b", "\n" * 300_000, "x" * 200_000,
             "word " * 60_000]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, ids int, row_id int")
    coded = byte_tokens.encode_texts(docs.repartition(3), rank_file())
    got = byte_tokens.decode_ids(coded, rank_file()).collect()
    assert Counter((r.row_id, bytes(r.decoded)) for r in got) == Counter((i, (t or "").encode()) for i, t in rows)
    encoding = byte_tokens.load_encoding(rank_file())
    for r in got:
        assert r.n_tokens * 4 == len(r.ids)
        if len(r.decoded) < 1000:
            assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(bytes(r.decoded).decode())
    assert byte_tokens.encode_texts(docs.limit(0), rank_file()).count() == 0


def test_part_of_a_character_stays_bytes(spark):
    encoding = byte_tokens.load_encoding(rank_file())
    whole = encoding.encode_ordinary("🜁")
    rows = spark.createDataFrame([(1, np.array(whole[:1], "<u4").tobytes())], "row_id long, ids binary")
    first = bytes(byte_tokens.decode_ids(rows, rank_file()).first().decoded)
    assert len(whole) > 1 and "🜁".encode().startswith(first) and first != "🜁".encode()
