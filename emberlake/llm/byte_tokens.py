"""Byte-level BPE token ids of whole texts, and texts back from token ids.

The merges come from a local rank file (a token's bytes in base64 and its rank per line)
and run in the ``tiktoken`` library. Its regular-expression engine gives up on very long
stretches of white space, so long texts are cut first, only where the split pattern cuts
as well: before white space that follows other text. A very long stretch of white space
is one piece by itself and skips the pattern. The ids are those of the uncut text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import common

MANY_LANGUAGE_RANKS = "byte_bpe_multi_50k.tiktoken"

# Contractions, words, numbers and signs with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts are cut into parts of about this many characters.
PART_CHARS = 50_000
# Bytes of results that a task holds before it passes them on.
_HELD_BYTES = 1 << 24


@lru_cache(maxsize=4)
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file, kept by the worker process from task to task."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def text_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[tuple[str, bool]]:
    """The text in parts that can be encoded apart, and whether a part is a single piece."""
    if len(text) <= part_chars:
        yield text, False
        return
    cut = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
    at = 0
    for space in [*regex.finditer(r"\p{White_Space}{%d,}" % max(2, part_chars), text), None]:
        end = space.start() if space else len(text)
        while end - at > part_chars and (found := cut.search(text, at + part_chars, end)):
            yield text[at:found.start()], False
            at = found.start()
        if at < end:
            yield text[at:end], False
        if space:
            # The last of the white space belongs to what follows it.
            at = space.end() - (space.end() < len(text))
            yield text[end:at], True


def encode_text(encoding: tiktoken.Encoding, text: str, part_chars: int = PART_CHARS) -> np.ndarray:
    parts = [np.array(encoding._encode_single_piece(part), np.uint32) if is_piece
             else encoding.encode_to_numpy(part, disallowed_special=())
             for part, is_piece in text_parts(text, part_chars)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _mapped(convert):
    """Arrow batches whose last column goes through ``convert``, a row at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, size = 0, [], 0
            for i, value in enumerate(batch.column(batch.num_columns - 1)):
                held.append(convert(value))
                size += len(held[-1])
                if size > _HELD_BYTES or i == batch.num_rows - 1:
                    rows = batch.slice(first, len(held))
                    yield rows.append_column("result", pa.array(held, pa.binary())).drop_columns(batch.schema.names[-1])
                    first, held, size = i + 1, [], 0
    return run


def encode_texts(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: ``row_id, row_hash, n_tokens, ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers. Names of special
    tokens are ordinary text. Null and empty texts have no ids; repeated rows are encoded
    as often as they occur; an empty table gives no rows.
    """
    common.text_batches(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def convert(text: pa.Scalar) -> bytes:
        return encode_text(load_encoding(rank_file, pattern), text.as_py()).astype("<u4").tobytes()

    coded = common.keyed_texts(docs, id_col, text_col).mapInArrow(
        _mapped(convert), f"row_id {id_type}, row_hash long, result binary")
    return coded.select("row_id", "row_hash", (F.octet_length("result") / 4).cast("long").alias("n_tokens"),
                        F.col("result").alias("ids"))


def decode_ids(rows: DataFrame, rank_file: str) -> DataFrame:
    """``rows`` with ``decoded``, the bytes that the token ids in ``ids`` stand for.

    The bytes of ids cut from a text's middle need not be valid UTF-8, so they stay bytes.
    """
    def convert(ids: pa.Scalar) -> bytes:
        return load_encoding(rank_file).decode_bytes(np.frombuffer(ids.as_py(), "<u4").tolist())

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return (rows.withColumn("coded", F.col("ids")).mapInArrow(_mapped(convert), f"{fields}, result binary")
            .withColumnRenamed("result", "decoded"))


def document_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every stored document's number of tokens, with digests of its ids and of the text they give."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MANY_LANGUAGE_RANKS)
    rows = decode_ids(encode_texts(common.read_table(spark, tables_dir, "documents"), rank_file), rank_file)
    return rows.select(F.col("row_id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
