"""Encode texts chunk by chunk, each distinct chunk once.

Byte-level tokenizers split a text before they merge, and always before a space that a
non-space follows. Text between such places (a word with its leading space, usually) has the
same ids wherever it stands, so a task works them out once per distinct chunk and then puts
the ids of whole texts together in arrays.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BEFORE_WORD = re.compile(r"(?= \S)")
#: Distinct chunks a Python worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 300_000


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices values[start : start + length], one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


class ChunkEncoder:
    """encode_new maps distinct chunks to their ids, each as little-endian uint32 bytes."""

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]]):
        self._encode_new, self._known = encode_new, {}

    def _ids(self, chunks: list[str], often: list[bool]) -> list[bytes]:
        """The ids of distinct chunks; those met `often` are remembered."""
        known = self._known
        new = [c for c in chunks if c not in known]
        fresh = dict(zip(new, self._encode_new(new), strict=True))
        found = [fresh[c] if c in fresh else known[c] for c in chunks]
        if len(known) > REMEMBERED:
            known.clear()
        known.update((c, fresh[c]) for c, kept in zip(chunks, often, strict=True) if kept and c in fresh)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's begin (and the last's end).

        A null text has no ids.
        """
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return np.zeros(0, "<u4"), np.zeros(1, np.int64)
        # Splitting at every space is quickest, and right unless a space stands beside other white space.
        split = pc.split_pattern(texts.cast(pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        distinct, index = words.dictionary.to_pylist(), words.indices.to_numpy()
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        spaced = np.array([not w or w[0].isspace() for w in distinct])[index]
        spaced[bounds[:-1]] = False  # no space stands before a text's first word
        slow = np.logical_or.reduceat(spaced, bounds[:-1])
        first = [_BEFORE_WORD.split(texts[i].as_py()) if slow[i] else [distinct[index[at]]] for i, at in enumerate(bounds[:-1])]

        other = list(set().union(*first))
        ids = self._ids(other, [False] * len(other))
        placed = dict(zip(other, ids, strict=True))
        heads = [b"".join(map(placed.__getitem__, x)) for x in first]
        used = np.zeros(len(distinct), bool)
        rest = np.repeat(~slow, np.diff(bounds))
        rest[bounds[:-1]] = False
        used[index[rest]] = True
        bodies = [b""] * len(distinct)
        at = np.flatnonzero(used)
        often = (np.bincount(index, minlength=len(distinct))[at] > 1).tolist()
        for i, x in zip(at, self._ids([" " + distinct[i] for i in at], often), strict=True):
            bodies[i] = x

        values = np.frombuffer(b"".join([*bodies, *heads]), "<u4")
        lengths = np.array([len(x) // 4 for x in [*bodies, *heads]])
        starts = np.cumsum(lengths) - lengths
        # Each text: its head, then its other words; the words of slow texts are all in the head.
        source = np.where(rest, index, -1)
        source[bounds[:-1]] = len(distinct) + np.arange(len(texts))
        kept = source >= 0
        sizes = np.where(kept, lengths[source], 0)
        total = np.concatenate([[0], np.cumsum(sizes)])
        return _gather(values, starts[source[kept]], sizes[kept]), total[bounds]


def id_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of int lists."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values.view("<i4"))
