"""Removal of passages that occur word for word earlier in the corpus.

A window of so many words is repeated if the same words stand somewhere before it. To compare
all windows of a corpus without sending each one, windows are dealt out by content: the
run of a few words with the smallest hash inside a window is its anchor, and neighbouring
windows with the same anchor travel as one segment. Equal windows have equal anchors, so they
meet in the same shard. Each shard builds an FM-index of its distinct segments and searches
it backwards for every window to find the earliest place of those words.

Segments whose anchor occurs once in the corpus can't repeat and stay at home. Copies of a
segment are merged before they are sent. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.fm_index import FMIndex
from mercato.llm.lookup import Maybe, fixed_table

_ANCHOR = 8
_SPACE = re.compile(rb"[ \t-\r]")
#: Bits of the field that tells which anchors may occur twice. When it fills up, more segments travel than need to.
_BITS = 1 << 26
#: Words of a shard that are indexed together, unless one anchor has more.
_SHARD = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at a time, up to the next white space.
_BLOCK = 1 << 20
#: Low bits of an anchor's hash that give way to its place in the text: more than the words a string can hold.
_PLACE = np.uint64((1 << 30) - 1)
_BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as many as were needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def grow(cls, size: int) -> None:
        if size > len(cls.up):
            cls.up = np.cumprod(np.append(np.uint64(1), np.full(size - 1, _ODD)))
            cls.down = np.cumprod(np.append(np.uint64(1), np.full(size - 1, np.uint64(pow(int(_ODD), -1, 1 << 64)))))


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, all words of a block worked out together from running sums over its bytes."""
    data = (text or "").encode()
    found = []
    while data:
        cut = len(data)
        if cut > _BLOCK and (gap := _SPACE.search(data, _BLOCK)):
            cut = gap.end()
        block, data = np.frombuffer(data[:cut], np.uint8), data[cut:]
        _Powers.grow(len(block))
        inside = np.concatenate([[False], (block != 32) & ((block < 9) | (block > 13)), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[block] * _Powers.up[: len(block)])])
        codes = (sums[ends] - sums[starts]) * _Powers.down[starts]
        found.append((codes ^ codes >> np.uint64(32)) * _ODD)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return (text or "").encode().split()


def _segments(text: str | None, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word codes, and per segment its anchor, first window, number of windows and how far into it the anchor stands."""
    codes = word_codes(text)
    anchor = min(_ANCHOR, window)
    if len(codes) < window:
        none = np.zeros(0, np.int64)
        return codes, none, none, none, none
    grams = np.zeros(len(codes) - anchor + 1, np.uint64)
    for i in range(anchor):
        grams = (grams ^ codes[i : i + len(grams)]) * _ODD
        grams ^= grams >> np.uint64(29)
    # The least hash of each window, by minima over 1, 2, 4 ... places; of equal ones the first.
    least, known, size = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64), 1, window - anchor + 1
    while known < size:
        step = min(known, size - known)
        least, known = np.minimum(least[:-step], least[step:]), known + step
    at = (least & _PLACE).astype(np.int64)
    starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return codes, grams[at[starts]].view(np.int64), starts, np.diff(np.append(starts, len(at))), at[starts] - starts


def _packed(codes: np.ndarray, start: int, end: int, spot: int, anchor: int) -> bytes:
    """A segment's word codes without those of its anchor, which all segments that meet share, after the anchor's spot."""
    spot_code = np.array([spot], np.uint64)
    return np.concatenate([spot_code, codes[start : start + spot], codes[start + spot + anchor : end]]).tobytes()


def _unpacked(words: bytes, key: int, anchor: int) -> np.ndarray:
    """The word codes of a packed segment; codes made from the anchor's hash stand for its words."""
    codes = np.frombuffer(words, np.uint64)
    spot, codes = int(codes[0]), codes[1:]
    stand_ins = (np.uint64(key & (1 << 64) - 1) ^ np.arange(1, anchor + 1, dtype=np.uint64)) * _ODD
    return np.concatenate([codes[:spot], stand_ins, codes[spot:]])


def _words_in(words: bytes, window: int) -> int:
    """How many words a packed segment has."""
    return len(words) // 8 - 1 + min(_ANCHOR, window)

def _earliest(segments: pd.DataFrame, window: int) -> Iterator[pd.DataFrame]:
    """Where each window of a shard's distinct segments first occurs, as (segment, docs, starts)."""
    alone = ~segments["anchor"].duplicated(keep=False).to_numpy()
    if alone.any():  # all copies of such a segment are alike, so its windows occur first where it does
        yield _first_places(segments[alone], window)
    if not alone.all():
        yield _search(segments[~alone], window)


def _first_places(segments: pd.DataFrame, window: int) -> pd.DataFrame:
    n = [_words_in(w, window) - window + 1 for w in segments["words"]]
    return pd.DataFrame({
        "segment": segments["segment"].to_numpy(),
        "docs": [np.full(k, d, "<i8").tobytes() for k, d in zip(n, segments["doc_id"], strict=True)],
        "starts": [np.arange(s, s + k, dtype="<i8").tobytes() for k, s in zip(n, segments["start"], strict=True)],
    })


def _search(segments: pd.DataFrame, window: int) -> pd.DataFrame:
    """The same by backward search in an index of the segments."""
    codes = [_unpacked(w, key, min(_ANCHOR, window)) for w, key in zip(segments["words"], segments["anchor"].tolist(), strict=True)]
    lengths = np.array([len(c) + 1 for c in codes])
    symbols = np.unique(np.concatenate(codes), return_inverse=True)[1] + 1
    text = np.zeros(lengths.sum(), np.int64)
    offset = np.cumsum(lengths) - lengths
    text[np.setdiff1d(np.arange(len(text)), offset + lengths - 1, assume_unique=True)] = symbols
    segment = np.repeat(np.arange(len(codes)), lengths)
    within = np.arange(len(text)) - offset[segment]
    doc, start = segments["doc_id"].to_numpy()[segment], segments["start"].to_numpy()[segment] + within
    windows = np.flatnonzero(within <= lengths[segment] - 1 - window)
    index = FMIndex(text)
    which, low, high = index.repeated(windows, window)
    # Intervals of equal windows are the same, those of others apart: the earliest place of each is found once.
    intervals, of = np.unique(low, return_inverse=True)
    ends = np.zeros(len(intervals), np.int64)
    ends[of] = high
    order = np.empty(len(text), np.int64)
    order[np.lexsort((start, doc))] = np.arange(len(text))
    by_row = np.append(order[index.suffixes], len(text))
    bounds = np.stack([intervals, ends], axis=1).ravel()
    first = np.minimum.reduceat(by_row, bounds)[::2] if len(bounds) else bounds
    place = np.empty(len(text), np.int64)
    place[order] = np.arange(len(text))
    source = windows.copy()
    source[which] = place[first[of]]
    cuts = np.searchsorted(segment[windows], np.arange(1, len(codes)))
    return pd.DataFrame({
        "segment": segments["segment"].to_numpy(),
        "docs": [x.astype("<i8").tobytes() for x in np.split(doc[source], cuts)],
        "starts": [x.astype("<i8").tobytes() for x in np.split(start[source], cuts)],
    })


def repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Segments of `docs(doc_id, text)` that may hold repeated windows: (doc_id, copy, start, docs, starts).

    start is the first window's first word. docs and starts hold, for each of the segment's windows, where its
    words occur first, as little-endian 64-bit integers. copy is a hash of the text, should rows share a doc_id.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("copy"), "text")

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_segments(t, window)[1] for t in batch["text"]]
            keys, n = np.unique(np.concatenate(found), return_counts=True) if found else ([], [])
            yield pd.DataFrame({"anchor": keys, "n": n})

    counts = texts.select("text").mapInPandas(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    at = F.col("anchor").bitwiseAND(F.lit(_BITS - 1))
    words = counts.where("n > 1").groupBy(F.shiftright(at, 6).cast("int").alias("place")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))).alias("word"))
    table = docs.sparkSession.range(1).select(fixed_table(words, "place", "word", _BITS // 64).alias("all"))
    field = docs.sparkSession.sparkContext.broadcast(np.array(table.first()["all"], np.int64).view(np.uint64))

    def found(whole: bool):
        """The segments that may repeat: with their words, or with the document they are from."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            bits = field.value
            for batch in batches:
                rows = []
                for doc_id, copy, text in zip(batch["doc_id"], batch["copy"], batch["text"], strict=True):
                    codes, anchor, starts, n, spots = _segments(text, window)
                    place = anchor & (_BITS - 1)
                    kept = np.flatnonzero(bits[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1))
                    for key, a, size, spot in zip(*(x[kept].tolist() for x in (anchor, starts, n, spots)), strict=True):
                        part = _packed(codes, a, a + size + window - 1, spot, min(_ANCHOR, window))
                        name = xxhash.xxh64_intdigest(part, seed=key & (1 << 64) - 1) - (1 << 63)
                        rows.append((name, doc_id, a, key, part) if whole else (name, doc_id, a, copy))
                yield pd.DataFrame(rows, columns=["segment", "doc_id", "start", *(["anchor", "words"] if whole else ["copy"])])

        return run

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += sum(map(len, batch["words"])) // 8
            if size < _SHARD:
                continue
            rows = pd.concat(held)
            # The last anchor may have more segments in the next batch.
            whole = (rows["anchor"] != rows["anchor"].iloc[-1]).to_numpy()
            if whole.any():
                yield from _earliest(rows[whole], window)
                rows = rows[~whole]
            held, size = [rows], sum(map(len, rows["words"])) // 8
        if held and len(rows := pd.concat(held)):
            yield from _earliest(rows, window)

    distinct = (
        texts.mapInPandas(found(True), "segment long, doc_id long, start long, anchor long, words binary")
        .groupBy("anchor", "segment", "words").agg(F.min(F.struct("doc_id", "start")).alias("first"))
        .select("anchor", "segment", "words", "first.*")
    )
    shards = distinct.repartition("anchor").sortWithinPartitions("anchor")
    earliest = shards.mapInPandas(search, "segment long, docs binary, starts binary")
    placed = texts.mapInPandas(found(False), "segment long, doc_id long, start long, copy long")
    return placed.join(earliest, "segment").select("doc_id", "copy", "start", "docs", "starts")


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Take every word out of `docs(doc_id, text)` that lies in a window of words seen earlier.

    Earlier means in a document with a smaller doc_id, or further up in the same one. Returns
    (doc_id, n_words, n_removed, kept), where kept has the words left, joined by one space. A
    null text has no words. A row without doc_id keeps all its words and repeats nothing.
    """
    def later(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, start, a, b in zip(batch["doc_id"], batch["start"], batch["docs"], batch["starts"], strict=True):
                own = start + np.arange(len(a) // 8)
                first, place = np.frombuffer(a, "<i8"), np.frombuffer(b, "<i8")
                found.append(own[(first < doc_id) | (first == doc_id) & (place < own)].astype("<i8").tobytes())
            rows = batch[["doc_id", "copy"]].assign(windows=found)
            yield rows[[bool(f) for f in found]]

    windows = repeated_windows(docs, window).mapInPandas(later, "doc_id long, copy long, windows binary")
    windows = windows.groupBy("doc_id", "copy").agg(F.collect_list("windows").alias("windows")).checkpoint()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"].tolist(), batch["text"], batch["windows"], strict=True):
                words = words_of(text if isinstance(text, str) else None)
                kept = words
                if found is not None:
                    change = np.zeros(len(words) + 1, np.int64)
                    starts = np.unique(np.frombuffer(b"".join(found), "<i8"))
                    change[starts] += 1
                    change[starts + window] -= 1
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    marked = Maybe(windows, "doc_id").holds(docs.select("doc_id", "text"), "doc_id")
    touched = marked.where("held").select("doc_id", "text", F.xxhash64("text").alias("copy")).join(windows, ["doc_id", "copy"], "left")
    untouched = marked.where("NOT held").select("doc_id", "text", F.lit(None).cast("array<binary>").alias("windows"))
    return touched.select(*untouched.columns).unionByName(untouched).mapInPandas(
        cut, f"doc_id {kind}, n_words long, n_removed long, kept string")
