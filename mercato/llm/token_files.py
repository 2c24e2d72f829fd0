"""Token ids in binary frames of patched frame-of-reference blocks.

Ids are cut into blocks of 128. From each block its minimum is subtracted, and the rest is
packed at the width that holds a chosen percentile of the block. Larger values keep their
low bits there and put the others in an exception list. An index at the head of each frame
gives every block's minimum, width and place, so a block can be read alone.

Files hold whole documents in ascending id order: each row of a file is one frame with its
documents' ids and lengths and the number of ids before it in that file. Files are Parquet
written and read by Spark, so they can lie in any store and lost tasks are redone.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm.arrow_columns import in_pieces
from mercato.llm.token_chunks import ChunkEncoder

BLOCK = 128
#: Ids in a frame, about; a document is never divided.
FRAME = 1 << 17
_HEAD = np.dtype([("low", "<u4"), ("width", "u1"), ("exceptions", "<u2"), ("start", "<u4")])


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values in `width` bits each, lowest bit first."""
    bits = values[:, :, None] >> np.arange(width, dtype=np.uint32) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8).reshape(len(values), -1), axis=1)


def _unpacked(data: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(data, axis=1).reshape(len(data), BLOCK, width)
    return bits @ (np.float64(2) ** np.arange(width)) if width else np.zeros((len(data), BLOCK))


def pack(ids: np.ndarray, percentile: float = 98) -> bytes:
    """A frame: number of ids, block index, packed blocks, exception places, exception high bits."""
    count = len(ids)
    padded = np.append(ids, np.repeat(ids[-1:], -count % BLOCK)).astype(np.uint32).reshape(-1, BLOCK)
    head = np.zeros(len(padded), _HEAD)
    if count:
        head["low"] = padded.min(axis=1)
        rest = padded - head["low"][:, None]
        most = np.partition(rest, (k := min(BLOCK - 1, int(BLOCK * percentile / 100))), axis=1)[:, k]
        head["width"] = np.ceil(np.log2(most.astype(float) + 1))
        head["start"] = np.cumsum([0, *(head["width"][:-1].astype(int) * BLOCK // 8)])
        high = rest.astype(np.uint64) >> head["width"][:, None].astype(np.uint64)
        head["exceptions"] = (high > 0).sum(axis=1)
    body = np.zeros(int(head["width"].sum(dtype=int)) * BLOCK // 8, np.uint8)
    for width in np.unique(head["width"]):
        rows = np.flatnonzero(head["width"] == width)
        body[head["start"][rows][:, None] + np.arange(int(width) * BLOCK // 8)] = _packed(rest[rows], int(width))
    places = np.nonzero(high)[1].astype(np.uint8) if count else b""
    patches = high[high > 0].astype("<u4") if count else b""
    return b"".join([np.uint32(count).tobytes(), head.tobytes(), bytes(body), bytes(places), bytes(patches)])


def unpack(frame: bytes) -> np.ndarray:
    """The ids of a frame written by `pack`."""
    count = int(np.frombuffer(frame, "<u4", 1)[0])
    blocks = -(-count // BLOCK)
    head = np.frombuffer(frame, _HEAD, blocks, 4)
    at = 4 + head.nbytes
    size, patched = int(head["width"].sum(dtype=int)) * BLOCK // 8, int(head["exceptions"].sum(dtype=int))
    body = np.frombuffer(frame, np.uint8, size, at)
    values = np.zeros((blocks, BLOCK), np.uint64)
    for width in np.unique(head["width"]):
        rows = np.flatnonzero(head["width"] == width)
        values[rows] = _unpacked(body[head["start"][rows][:, None] + np.arange(int(width) * BLOCK // 8)], int(width))
    row = np.repeat(np.arange(blocks), head["exceptions"])
    place = np.frombuffer(frame, np.uint8, patched, at + size)
    high = np.frombuffer(frame, "<u4", patched, at + size + patched).astype(np.uint64)
    values[row, place] += high << head["width"][row].astype(np.uint64)
    return (values + head["low"][:, None]).ravel()[:count].astype("<u4")


class TokenizerModel:
    """A tokenizer file's content; each Python worker loads it once and remembers its chunks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.content = file.read()

    def chunk_encoder(self) -> ChunkEncoder:
        if "_encoder" not in self.__dict__:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
            tokenizer = Tokenizer.from_str(self.content)
            tokenizer.encode_special_tokens = True

            def encode(chunks: list[str]) -> list[bytes]:
                """Chunks that begin with a word's space are encoded many at a time, as one text."""
                found: dict[str, bytes] = {}
                spaced = [c for c in chunks if len(c) > 1 and c[0] == " " and not c[1].isspace()]
                for at in range(0, len(spaced), 4096):
                    group = spaced[at : at + 4096]
                    whole = tokenizer.encode("".join(group), add_special_tokens=False)
                    ends = np.searchsorted([start for start, _ in whole.offsets], np.cumsum([len(c) for c in group])).tolist()
                    ids = array("I", whole.ids).tobytes()
                    found.update((c, ids[4 * a : 4 * b]) for c, a, b in zip(group, [0, *ends], ends))
                rest = [c for c in chunks if c not in found]
                found.update((c, array("I", x.ids).tobytes()) for c, x in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True))
                return list(map(found.__getitem__, chunks))

            self._encoder = ChunkEncoder(encode)
        return self._encoder


def write_token_files(docs: DataFrame, model: TokenizerModel, folder: str, end_id: int) -> None:
    """Encode `docs(doc_id, text)` and write the ids to a new `folder`, in ascending doc_id order.

    Each document (a null text is empty) ends with `end_id`. Documents are dealt into ranges
    of ids, one file each, so no task sees more than its range.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = shared.value.chunk_encoder(), TaskContext.get().partitionId(), 0
        for batch in (piece for whole in batches for piece in in_pieces(whole, "text")):
            ids, bounds = encoder.encode(batch["text"])
            lengths = np.diff(bounds) + 1
            ids = np.insert(ids, bounds[1:], end_id)
            # A frame closes with the document that fills it.
            place = np.cumsum(lengths)
            frame = (place - lengths) // FRAME
            for at in np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(frame)) + 1):
                first, last = int(place[at[0]] - lengths[at[0]]), int(place[at[-1]])
                row = {"part": part, "before": before + first, "n_ids": last - first, "lengths": lengths[at],
                       "doc_ids": batch["doc_id"].take(pa.array(at)).to_pylist(), "frame": pack(ids[first:last])}
                yield pa.RecordBatch.from_pylist([row], schema)
            before += len(ids)

    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("frame", pa.binary())])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(frames, "part int, before long, n_ids long, doc_ids array<long>, lengths array<long>, frame binary").write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files back as (doc_id, start, ids): ids as little-endian unsigned 32-bit integers,
    start the number of ids of all documents before."""
    frames = spark.read.parquet(folder)
    # One row for each file: this window is as short as the list of files.
    files = frames.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    offsets = files.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("offset"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, ends = unpack(row.frame), np.cumsum(row.lengths)
                starts = ends - row.lengths
                yield pd.DataFrame({"doc_id": row.doc_ids, "start": row.offset + row.before + starts,
                                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]})

    return frames.join(F.broadcast(offsets), "part").select("offset", "before", "doc_ids", "lengths", "frame").mapInPandas(
        documents, "doc_id long, start long, ids binary")
