"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph is hashed to a wide vector, and a text's fingerprint is the sum of its
paragraphs' vectors, each number modulo a power of two. The order of paragraphs doesn't matter,
and a paragraph is added or taken away without reading the others.

A vector has two parts. Eight 64-bit numbers from a cryptographic hash tell whether two texts
have the same paragraphs. `CELLS` 32-bit numbers count the paragraph's three-word shingles,
each up or down in one cell, so that the angle between two sums tells how much the texts share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 256
#: Distinct words a Python worker remembers before it starts afresh.
_REMEMBERED = 250_000
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > _REMEMBERED:
            self.clear()
        self[word] = found = 0 if word == "\n" else xxhash.xxh64_intdigest(word.encode()) | 1
        return found


_hashes = _WordHashes()


def fingerprint(text: str | None) -> bytes:
    """The sum of the vectors of a text's paragraphs (lines); null counts as empty, which is all zero."""
    if not text:
        return bytes(4 * CELLS + 64)
    # Two marks after each paragraph keep shingles from reaching into the next one.
    words = [*text.replace("\n", " \n \n ").split(" "), "\n", "\n"]
    codes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    shingles = (codes[:-2] * _ODD[0] ^ codes[1:-1]) * _ODD[1] ^ codes[2:]
    shingles = shingles[codes[:-2] != 0] * _ODD[2]
    cells = np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=2 * CELLS)
    counts = (cells[:CELLS] - cells[CELLS:]).astype("<u4")
    whole = b"".join(blake2b(p.encode()).digest() for p in text.split("\n"))
    return counts.tobytes() + np.frombuffer(whole, "<u8").reshape(-1, 8).sum(axis=0, dtype="<u8").tobytes()


def _combine(a: bytes, b: bytes, how: Callable) -> bytes:
    cells = how(np.frombuffer(a, "<u4", CELLS), np.frombuffer(b, "<u4", CELLS))
    return cells.tobytes() + how(np.frombuffer(a, "<u8", 8, 4 * CELLS), np.frombuffer(b, "<u8", 8, 4 * CELLS)).tobytes()


def add(a: bytes, b: bytes) -> bytes:
    """The fingerprint of all paragraphs of two texts."""
    return _combine(a, b, np.add)


def subtract(a: bytes, b: bytes) -> bytes:
    """The fingerprint of a text after the paragraphs of another are taken out of it."""
    return _combine(a, b, np.subtract)


def likeness(a: bytes, b: bytes) -> float:
    """About the share of shingles that two texts have in common: 1 for equal fingerprints, near 0 for unrelated texts."""
    if a == b:
        return 1.0
    x, y = np.frombuffer(a, "<i4", CELLS).astype(float), np.frombuffer(b, "<i4", CELLS).astype(float)
    return float(np.clip(x @ y / max(x @ x, y @ y, 1.0), 0.0, 1.0))


def _compare(doc_ids: list, texts: list[str | None], following: list[str | None]) -> pd.DataFrame:
    """Fingerprints of texts, and of each with its last third replaced by the start of the text that follows."""
    rows = []
    for key, text, other in zip(doc_ids, map(_or_empty, texts), map(_or_empty, following), strict=True):
        replaced = len(text) // 3
        edited = text[: len(text) - replaced] + other[:replaced]
        own, changed, beside = fingerprint(text), fingerprint(edited), fingerprint(other)
        rows.append((key, len(text), sha256(edited.encode()).hexdigest(), own, changed, likeness(own, changed), likeness(own, beside)))
    return pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _or_empty(text: str | None) -> str:
    return text if isinstance(text, str) else ""


def compare_with_next(docs: DataFrame, folder: str) -> DataFrame:
    """Fingerprint each of `docs(doc_id, text)` and compare it with an edited text and with the next document.

    Next means by descending doc_id (equal ids by text, null ids last); after the last comes the first.
    The edited text has its last third of code points replaced by as many from the start of
    the next document, or all it has. `folder` must be new; it takes what tasks find.

    Documents are sorted across tasks. Each task pairs its own neighbours and hands on its
    first and last text, so a second, small step can pair the ends.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = "n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, first, ids, texts = TaskContext.get().partitionId(), True, [], []

        def end(place: str) -> pd.DataFrame:
            """One document as read, to be paired later."""
            row = dict.fromkeys(columns) | {"part": part, "place": place, "doc_id": ids[-1], "text": texts[-1]}
            return pd.DataFrame([row], dtype=object)

        for batch in batches:
            for key, text in zip(batch["doc_id"].tolist(), batch["text"].tolist(), strict=True):
                ids.append(key)
                texts.append(text if isinstance(text, str) else None)
                if first:
                    first = False
                    yield end("first")
            if len(ids) > 1:
                yield _compare(ids[:-1], texts[:-1], texts[1:]).assign(part=part, place="within", text=None)[columns]
            ids, texts = ids[-1:], texts[-1:]
        if ids:
            yield end("last")

    fields = f"part int, place string, doc_id {kind}, text string, {result}"
    columns = [f.split()[0] for f in fields.split(", ")]
    # Ranges are chosen by id alone, so the sample that the driver chooses them from holds no texts.
    by_id = F.col("doc_id").desc_nulls_last()
    ordered = docs.select("doc_id", "text").repartitionByRange(by_id).sortWithinPartitions(by_id, F.col("text").asc_nulls_first())
    # Most counts of a fingerprint are small, which zstd packs well.
    ordered.mapInPandas(pair, fields).write.option("compression", "zstd").parquet(folder)
    written = docs.sparkSession.read.schema(fields).parquet(folder)

    # One row for each task: this window is as short as the list of tasks.
    ends = written.where("place != 'within'").groupBy("part").agg(
        F.max(F.when(F.col("place") == "first", F.struct("text"))).alias("first"),
        F.max(F.when(F.col("place") == "last", F.struct("doc_id", "text"))).alias("last"))
    by_part = Window.orderBy("part")
    following = F.coalesce(F.lead("first").over(by_part), F.first("first").over(by_part))
    ends = ends.select("last.doc_id", "last.text", following["text"].alias("following"))

    def pair_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _compare(list(batch["doc_id"]), list(batch["text"]), list(batch["following"]))

    inner = written.where("place = 'within'").select("doc_id", *columns[4:])
    both = inner.unionByName(ends.mapInPandas(pair_ends, f"doc_id {kind}, {result}"))
    return both.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})
