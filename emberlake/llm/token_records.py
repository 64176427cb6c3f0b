"""Token ids as length-delimited binary records.

A data file (``part-*.tokens``) is a row of records. Each is framed as

    length of the payload      unsigned 64-bit
    masked checksum of length  unsigned 32-bit
    payload
    masked checksum of payload unsigned 32-bit

all little-endian. The payload holds one document: whether it has an id (1 byte), the id
(signed 64-bit), the bytes per token (1 byte) and the token ids. Checksums are CRC-32,
rotated right by 15 bits plus 0xa282ead8, so that checksums of data that holds checksums
stay meaningful. Next to each data file, ``part-*.index`` lists every record's offset as
unsigned 64-bit numbers, so that readers can fetch records in shuffled order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import common
from emberlake.llm.tokens import shared_encoder
from emberlake.session import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

_HEAD = struct.Struct("<QI")
_DOCUMENT = struct.Struct("<?qB")
_READ_BYTES = 1 << 22


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked_checksum(length)), payload,
                     struct.pack("<I", masked_checksum(payload))])


def read_frame(source) -> bytes | None:
    """The next payload of an open file, or None at its end; raises on damaged data."""
    head = source.read(_HEAD.size)
    if not head:
        return None
    if len(head) < _HEAD.size or masked_checksum(head[:8]) != _HEAD.unpack(head)[1]:
        raise ValueError("damaged record length")
    length = _HEAD.unpack(head)[0]
    body = source.read(length + 4)
    payload = body[:length]
    if len(body) < length + 4 or masked_checksum(payload) != struct.unpack("<I", body[length:])[0]:
        raise ValueError("damaged record")
    return payload


def pack_document(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    return _DOCUMENT.pack(doc_id is not None, doc_id or 0, width) + ids.astype(f"<u{width}", copy=False).tobytes()


def unpack_document(payload: bytes) -> tuple[int | None, np.ndarray]:
    has_id, doc_id, width = _DOCUMENT.unpack_from(payload)
    return (doc_id if has_id else None), np.frombuffer(payload, f"<u{width}", offset=_DOCUMENT.size)


def read_at(data_file: str, offsets: list[int]) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents at some of the index's offsets, in the order asked for."""
    folder, name = data_file.rsplit("/", 1)
    fs, path = common.open_folder(folder)
    with fs.open_input_file(f"{path}/{name}") as source:
        for offset in offsets:
            source.seek(offset)
            yield unpack_document(read_frame(source))


def _writer(folder: str, tokenizer_file: str, end_id: int, keeps_spaces: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        name = f"part-{context.partitionId():06d}"
        encoder = shared_encoder(tokenizer_file, keeps_spaces)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        offsets, tokens, at = [], 0, 0

        def records() -> Iterator[bytes]:
            nonlocal tokens, at
            for batch in batches:
                ids, ends = encoder.encode(batch.column(1))
                ids = np.insert(ids, ends[1:], end_id).astype(f"<u{width}")
                ends = (ends + np.arange(len(ends))).tolist()
                tokens += len(ids)
                for doc_id, start, end in zip(batch.column(0).to_pylist(), ends, ends[1:]):
                    record = frame(pack_document(doc_id, ids[start:end], width))
                    offsets.append(at)
                    at += len(record)
                    yield record

        common.write_once(folder, f"{name}.tokens", context.taskAttemptId(), records())
        common.write_once(folder, f"{name}.index", context.taskAttemptId(), iter([np.array(offsets, "<u8").tobytes()]))
        yield pa.RecordBatch.from_arrays([pa.array([f"{name}.tokens"]), pa.array([len(offsets)], pa.int64()),
                                          pa.array([tokens], pa.int64())], names=["file", "documents", "tokens"])
    return run


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID,
                        keeps_spaces: bool = False, id_col: str = "doc_id", text_col: str = "text") -> list:
    """Write all documents in ascending id order; returns one row per file, in order.

    Rows are ``file, documents, tokens``. Ids are integers; missing ids come last. Null
    and empty texts hold only the end id. Repeated rows are written as often as they
    occur. An empty table gives files without records, or none.
    """
    common.text_batches(docs.sparkSession)
    order = [F.col("row_id").asc_nulls_last(), F.col("row_hash")]
    written = (common.keyed_texts(docs, id_col, text_col).withColumn("row_id", F.col("row_id").cast("long"))
               .repartitionByRange(*order).sortWithinPartitions(*order).select("row_id", "text")
               .mapInArrow(_writer(folder, tokenizer_file, end_id, keeps_spaces), "file string, documents long, tokens long"))
    return sorted(written.collect())


def read_token_records(spark: SparkSession, folder: str, files: list) -> DataFrame:
    """One row per written document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files. The checksum is
    taken of the ids as little-endian unsigned 32-bit integers.
    """
    starts = np.concatenate([[0], np.cumsum([f.tokens for f in files])]).tolist()
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not files:
        return spark.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = common.open_folder(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                with fs.open_input_stream(f"{path}/{name}", buffer_size=_READ_BYTES) as source:
                    while (payload := read_frame(source)) is not None:
                        doc_id, ids = unpack_document(payload)
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                                 [pa.array([], pa.int64())] * 4,
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = spark.createDataFrame([(f.file, s) for f, s in zip(files, starts)], "file string, start long")
    return listed.repartition(len(files), "file").mapInArrow(run, schema)


def document_token_records(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every stored document's token ids and read the files back."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    folder = scratch_path(spark, "token-records")
    files = write_token_records(common.read_table(spark, tables_dir, "documents"), folder, tokenizer_file)
    return read_token_records(spark, folder, files)
