"""SimHash fingerprints, and groups of fingerprints within a few bits of each other.

Fingerprints are 64 bits, each the majority vote of a text's word-shingle hashes. Two
fingerprints that differ in at most k bits agree entirely on all but k of the blocks their
bits are cut into. So each fingerprint is dealt out once for every choice of blocks to agree
on, and a task joins those that meet there with themselves in a binary trie: pairs of nodes
go down together, the bits in which they differ add up, and a pair over the budget is dropped
with all below it. A task reports only how its fingerprints hang together, not their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.components import connected_components

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Pairs of trie nodes with at most so many pairs of fingerprints are compared outright.
_SMALL = 64
#: Pairs compared at a time, which bounds a task's memory.
_CHUNK = 1 << 21


def fingerprint(text: str | None, words: int = 4) -> int:
    """The SimHash of a text's shingles of so many words, A-Z in lower case; 0 without words.

    A text with fewer words is one shingle. Shingles are hashed with XXH64, seed 42.
    """
    found = (text or "").encode().translate(_LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = [0, *ends[:-1].tolist()]
    last = (ends[min(words, len(found)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last, strict=False)], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def add_fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of `docs(doc_id, text)`; the fingerprint is a signed 64-bit integer."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, words) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking a[i] with b[i]; a label is the lowest position of its group."""
    while (apart := labels[a] != labels[b]).any():
        a, b = a[apart], b[apart]
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        np.minimum.at(labels, high, low)
        while (labels != (further := labels[labels])).any():
            labels = further
    return labels


def link_groups(values: np.ndarray, group: np.ndarray, bits: int) -> np.ndarray:
    """Trie self-join of distinct values within each group.

    `values` (unsigned) are sorted by group, then value. Returns for each the position of the
    first one that it hangs together with through steps of at most `bits` differing bits.
    """
    labels = np.arange(len(values))
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(values) else labels
    ends = np.append(starts[1:], len(values))
    kept = ends - starts > 1
    a = b = np.stack([starts[kept], ends[kept]])
    differ = np.zeros(a.shape[1], np.int64)
    for bit in range(63, -2, -1):
        if not differ.size:
            break
        # Nodes whose fingerprints all hang together already have nothing to add.
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        one = (changes[a[1] - 1] == changes[a[0]]) & (changes[b[1] - 1] == changes[b[0]]) & (labels[a[0]] == labels[b[0]])
        a, b, differ = a[:, ~one], b[:, ~one], differ[~one]
        pairs = (a[1] - a[0]) * (b[1] - b[0])
        small = pairs <= _SMALL
        for at in np.array_split(np.flatnonzero(small), max(1, int(pairs[small].sum()) // _CHUNK)):
            n = pairs[at]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            width = np.repeat(b[1, at] - b[0, at], n)
            i, j = np.repeat(a[0, at], n) + within // width, np.repeat(b[0, at], n) + within % width
            near = np.bitwise_count(values[i] ^ values[j]) <= bits
            labels = _merge(labels, i[near], j[near])
        a, b, differ = a[:, ~small], b[:, ~small], differ[~small]
        if bit < 0 or not differ.size:
            break
        ones = np.concatenate([[0], np.cumsum(values >> np.uint64(bit) & np.uint64(1))]).astype(np.int64)

        def halves(node: np.ndarray, ones: np.ndarray = ones) -> tuple[np.ndarray, np.ndarray]:
            middle = node[1] - (ones[node[1]] - ones[node[0]])
            return np.stack([node[0], middle]), np.stack([middle, node[1]])

        (a0, a1), (b0, b1) = halves(a), halves(b)
        other = a[0] != b[0]  # a node with itself has its two halves as one pair only
        a = np.concatenate([a0, a1, a0, a1[:, other]], axis=1)
        b = np.concatenate([b0, b1, b1, b0[:, other]], axis=1)
        differ = np.concatenate([differ, differ, differ + 1, differ[other] + 1])
        kept = (a[0] < a[1]) & (b[0] < b[1]) & (differ <= bits)
        a, b, differ = a[:, kept], b[:, kept], differ[kept]
    return labels


def _block_choices(count: int, bits: int) -> list[int]:
    """Masks of the bits to agree on: all choices of all but `bits` blocks.

    More fingerprints take more blocks, so that few meet by chance.
    """
    blocks = bits + 1
    while blocks < 3 * bits + 1 and count > 64 << (64 * (blocks - bits) // blocks):
        blocks += 1
    cuts = np.linspace(0, 64, blocks + 1).astype(int).tolist()
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [sum(x) for x in combinations(masks, blocks - bits)]


def near_fingerprints(fingerprints: DataFrame, bits: int = 4) -> DataFrame:
    """Links (fingerprint, other) that join all of `fingerprints(fingerprint)` within `bits` of each other.

    Two fingerprints within reach are linked directly or through others; the links number at
    most one for each fingerprint and choice of blocks.
    """
    distinct = fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    masks = _block_choices(distinct.count(), bits)
    keys = [F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m if m < 1 << 63 else m - (1 << 64))).alias("agreed"))
            for i, m in enumerate(masks)]
    dealt = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("key.choice", "key.agreed", "fingerprint")

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            choice, agreed = rows["choice"].to_numpy(), rows["agreed"].to_numpy()
            # The last group may go on in the next batch.
            last = np.flatnonzero((choice[1:] != choice[:-1]) | (agreed[1:] != agreed[:-1]))
            cut = int(last[-1]) + 1 if last.size else 0
            held = rows.iloc[cut:]
            yield found(rows.iloc[:cut])
        if held is not None:
            yield found(held)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        group = rows["choice"].to_numpy().astype(np.int64), rows["agreed"].to_numpy()
        number = np.cumsum(np.append(0, (group[0][1:] != group[0][:-1]) | (group[1][1:] != group[1][:-1]))) if len(rows) else group[1]
        order = np.lexsort((values, number))
        values, labels = values[order], link_groups(values[order], number[order], bits)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pd.DataFrame({"fingerprint": values[linked].view(np.int64), "other": values[labels[linked]].view(np.int64)})

    return dealt.repartition("choice", "agreed").sortWithinPartitions("choice", "agreed").mapInPandas(join, "fingerprint long, other long")


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """Group `docs(doc_id, text)` by fingerprints at most `bits` apart, directly or through others.

    Returns (doc_id, fingerprint, component_id), one row for each document; component_id is
    the smallest doc_id of the group, its own if nothing is near. Texts without words (null,
    empty) have fingerprint 0 and are linked like any other.
    """
    marked = add_fingerprints(docs, words).checkpoint()
    groups = connected_components(near_fingerprints(marked, bits), "fingerprint", "other")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    known = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    known = known.checkpoint()
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(known.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
