"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

The distinct words of a block of texts are laid out in one array of tokens with links to
their neighbours. An inverted index holds, for each merge, the positions where its pair
stands. Merges are taken in rank order; each touches only its own positions and updates the
pairs with the two neighbours there. A word that is itself in the vocabulary is its token.
"""

from __future__ import annotations

import base64
import heapq
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from mercato.llm.arrow_columns import replace_column
from mercato.llm.token_chunks import ChunkEncoder, id_lists

#: How texts are split before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class MergeReplay:
    """A vocabulary of byte strings by rank; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._shift = max(ranks.values(), default=0).bit_length()
        #: Rank of the token that each pair of tokens merges into.
        self._pairs = {
            left << self._shift | right: rank
            for token, rank in ranks.items() for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        self._single = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = (self._single[:, None] << self._shift | self._single).ravel()
        self._of_bytes = np.array([self._pairs.get(p, -1) for p in pairs.tolist()])

    def _positions(self, data: np.ndarray, ends: np.ndarray) -> dict[int, list[int]]:
        """The inverted index at the outset: for each merge, where its pair of bytes stands."""
        ranks = self._of_bytes[data[:-1].astype(int) << 8 | data[1:]]
        ranks[ends[:-1]] = ranks[ends - 1] = -1  # no pair reaches from one word into the next
        at = np.flatnonzero(ranks >= 0)
        at = at[np.argsort(ranks[at], kind="stable")]
        merges, first = np.unique(ranks[at], return_index=True)
        at = at.tolist()
        bounds = [*first.tolist(), len(at)]
        return {m: at[a:b] for m, a, b in zip(merges.tolist(), bounds, bounds[1:])}

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word (not empty) as little-endian uint32 bytes, all merges replayed over all words together."""
        if not words:
            return []
        # After each word stands a -1, which merges with nothing.
        data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        where = self._positions(data, ends)
        single = self._single[data]
        single[ends] = -1
        token = single.tolist()
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        pairs, shift = self._pairs.get, self._shift
        ranks = list(where)
        heapq.heapify(ranks)
        while ranks:
            merged = heapq.heappop(ranks)
            for at in sorted(where.pop(merged)):
                right = after[at]
                if pairs(token[at] << shift | token[right]) != merged:
                    continue  # a neighbour took one side first
                token[at], token[right] = merged, -1
                after[at] = beyond = after[right]
                before[beyond] = at
                left = before[at]
                if (rank := pairs(token[left] << shift | merged)) is not None:
                    if rank in where:
                        where[rank].append(left)
                    else:
                        where[rank] = [left]
                        heapq.heappush(ranks, rank)
                if (rank := pairs(merged << shift | token[beyond])) is not None:
                    if rank in where:
                        where[rank].append(at)
                    else:
                        where[rank] = [at]
                        heapq.heappush(ranks, rank)
        ids = np.array(token, "<i4")
        kept = ids >= 0
        bounds = [0, *(4 * np.cumsum(kept)[ends]).tolist()]
        found = ids[kept].tobytes()
        return [found[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk as little-endian uint32 bytes, each distinct word worked out once."""
        split = [SPLIT.findall(c) for c in chunks]
        words = list(set().union(*split))
        data = [w.encode() for w in words]
        whole = [self.ranks.get(w) for w in data]
        ids = {w: r.to_bytes(4, "little") for w, r in zip(words, whole, strict=True) if r is not None}
        rest = [i for i, r in enumerate(whole) if r is None]
        ids.update(zip([words[i] for i in rest], self.encode_words([data[i] for i in rest]), strict=True))
        return [b"".join(map(ids.__getitem__, s)) for s in split]


class Vocabulary:
    """Tokens by rank. What a Python worker learns while encoding stays with it for its next tasks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @cached_property
    def encoder(self) -> ChunkEncoder:
        return ChunkEncoder(MergeReplay(self.ranks).encode_chunks)

    @cached_property
    def tokens(self) -> pa.Array:
        """The token of each rank, null where there is none."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(tokens.get, range(max(tokens, default=-1) + 1)), pa.binary())


def read_vocabulary(path: str) -> Vocabulary:
    """A vocabulary file of lines with a token in base64 and its rank, read by the driver."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def join_tokens(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """The tokens of each list of ids, joined (null: empty). An id without a token is an error."""
    found = tokens.take(lists.flatten())
    if found.null_count:
        raise ValueError("ids hold a number that is no token's rank")
    # Tokens taken in a row lie end to end, so a list's bytes begin where its first token does.
    bounds = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)])
    starts = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1) if len(found) else np.zeros(1, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(starts[bounds]), found.buffers()[2]])


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace column `text` by `ids`, the token ids of each whole text (null: no ids).

    All other columns stay. What is broadcast is the vocabulary file's content.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary.ranks))
    return replace_column(docs, text, ids, "array<int>", lambda texts: id_lists(*shared.value.encoder.encode(texts)))


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replace column `ids` by `decoded`, the bytes that the ids stand for (null: empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary.ranks))

    def run(lists: pa.Array) -> pa.Array:
        return join_tokens(lists, shared.value.tokens)

    return replace_column(docs, ids, decoded, "binary", run)
