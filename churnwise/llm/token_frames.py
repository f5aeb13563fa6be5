"""Token files made of independent zstandard frames with a trailing seek table.

A file holds frames of whole documents, then one skippable frame with the seek table, so any
zstandard tool can also decompress the file from start to end. The seek table lists each
document (id, tokens, frame) and each frame (compressed bytes, CRC-32 of its ids). A reader
takes the footer, finds the frames of the documents it wants, and decompresses only those.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.scratch import stored
from churnwise.llm.token_ids import word_ids

SKIPPABLE = 0x184D2A5E
FOOTER = struct.Struct("<qII")  # place among the files, documents, frames
MARK = b"TOKENS1\n"  # ends with the line end that closes each record of Spark's text writer
DOCUMENT = np.dtype([("id", "<i8"), ("has_id", "?"), ("tokens", "<u8"), ("frame", "<u4")])
FRAME = np.dtype([("bytes", "<u8"), ("crc32", "<u4")])
FRAME_BYTES = 1 << 20
FILE_BYTES = 32 << 20


def pack_file(place: int, documents: Sequence[tuple[int | None, bytes]], frame_bytes: int = FRAME_BYTES) -> bytes:
    """One token file; ``documents`` are ids with their tokens as unsigned 32-bit integers."""
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    frames, listed, waiting, size = [], [], [], 0
    crcs = []

    def close() -> None:
        raw = b"".join(waiting)
        frames.append(compress(raw))
        crcs.append(zlib.crc32(raw))
        waiting.clear()

    for doc_id, ids in documents:
        if waiting and size + len(ids) > frame_bytes:
            close()
            size = 0
        listed.append((doc_id or 0, doc_id is not None, len(ids) // 4, len(frames)))
        waiting.append(ids)
        size += len(ids)
    if waiting:
        close()
    table = np.array(listed, DOCUMENT).tobytes() + np.array([(len(f), c) for f, c in zip(frames, crcs)], FRAME).tobytes()
    table += FOOTER.pack(place, len(listed), len(frames)) + MARK
    return b"".join(frames) + struct.pack("<II", SKIPPABLE, len(table)) + table


def seek_table(file: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """The file's place, its documents and its frames."""
    if not file.endswith(MARK):
        raise ValueError("not a token file")
    at = len(file) - len(MARK) - FOOTER.size
    place, n_documents, n_frames = FOOTER.unpack_from(file, at)
    at -= n_frames * FRAME.itemsize
    frames = np.frombuffer(file, FRAME, n_frames, at)
    return place, np.frombuffer(file, DOCUMENT, n_documents, at - n_documents * DOCUMENT.itemsize), frames


def unpack_file(file: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int, int, int | None, int, bytes]]:
    """(place of the file, number in it, id, tokens before it in the file, ids) of the wanted documents."""
    place, documents, frames = seek_table(file)
    starts = np.concatenate([[0], np.cumsum(frames["bytes"])]).astype(np.int64)
    before, opened, raw, at = 0, -1, b"", 0
    for number, (doc_id, has_id, tokens, frame) in enumerate(documents.tolist()):
        if frame != opened:
            opened, raw, at = frame, None, 0
        if wanted is None or (has_id and doc_id in wanted):
            if raw is None:
                raw = zstandard.ZstdDecompressor().decompress(file[starts[frame] : starts[frame + 1]])
                if zlib.crc32(raw) != frames["crc32"][frame]:
                    raise ValueError(f"frame {frame} is damaged")
            yield place, number, doc_id if has_id else None, before, raw[at : at + 4 * tokens]
        at += 4 * tokens
        before += tokens


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending id order.

    A null text is empty. Rows without an id come first; rows that repeat an id are all kept,
    in order of their texts. No rows give no files. Other columns are not read.
    """
    ordered = (
        docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, end = word_ids(tokenizer_file), struct.pack("<I", end_id)
        place, waiting, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = vocabulary.of_text(text.as_py()) + end
                waiting.append((doc_id, ids))
                size += len(ids)
                if size >= FILE_BYTES:
                    yield pa.RecordBatch.from_pydict({"file": pa.array([pack_file(place, waiting)], pa.binary())})
                    place, waiting, size = place + 1, [], 0
        if waiting:
            yield pa.RecordBatch.from_pydict({"file": pa.array([pack_file(place, waiting)], pa.binary())})

    # The text writer puts the bytes down as they are and adds the line end, so it gets all but the last byte.
    files = ordered.mapInArrow(encode, "file binary")
    files.select(F.expr("cast(substring(file, 1, octet_length(file) - 1) as string)")).write.option(
        "maxRecordsPerFile", 1
    ).text(path)


def read_token_files(spark: SparkSession, path: str, wanted: Sequence[int] | None = None) -> DataFrame:
    """(place, number, doc_id, before, ids) per document, of all or only of the ``wanted`` ids."""
    ask = None if wanted is None else set(wanted)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["place", "number", "doc_id", "before", "ids"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for file in batch["content"]:
                rows = []
                for row in unpack_file(file.as_py(), ask):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(decode, "place long, number long, doc_id long, before long, ids binary")


def token_positions(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): each document's place in the stream of all ids.

    ``start`` counts the ids of all documents before it, from one total per file. The lengths
    are stored, as both the totals and the result need them and the files should be read once.
    """
    documents = tokens.select(
        "place", "doc_id", "before", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    documents = stored(documents, "token_lengths")
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    files = documents.groupBy("place").agg(F.sum("n_tokens").alias("total"))
    files = files.select("place", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    return documents.join(files, "place").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
