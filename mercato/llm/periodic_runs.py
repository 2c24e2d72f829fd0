"""Find stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period that it repeats several times, and that no
neighbouring word extends. The words of many texts are worked on together:

1. Every window of words that a run must repeat is hashed; words in windows that occur only
   once in their text can't belong to a run, and are left out.
2. What remains is compressed to a grammar: pairs of symbols that occur again are replaced by a
   new symbol, the most frequent ones first, until no pair occurs twice. Copies of a passage,
   in one text or in many, thus end up as one symbol.
3. A run within a symbol's words either lies within one of its two parts, or crosses the place
   where they meet. So only the crossing runs are looked for, once per symbol.
4. They are carried over to every place where the symbol stands. A run that a longer one with the same
   period contains was cut short by the symbol's end, and is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mercato.llm.arrow_columns import in_pieces

#: An odd number without structure, to mix hashes with.
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes, or of two numbers."""
    x = (a.astype(np.uint64) * MIX) ^ (b.astype(np.uint64) + (a.astype(np.uint64) >> np.uint64(7)))
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def _recurring(keys: np.ndarray) -> np.ndarray:
    """Of each key, whether it occurs more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again


def repeated_stretches(words: np.ndarray, text: np.ndarray, window: int) -> np.ndarray:
    """Of each word, whether it lies in a window of words that occurs again in the same text.

    `text` numbers the text of each word, ascending. Equal hashes of different windows only keep more words.
    """
    kept = np.zeros(len(words), bool)
    if len(words) < window:
        return kept
    size, hashed = 1, _mixed(words, words)
    while size < window:  # doubled, the last time with an overlap
        step = min(size, window - size)
        hashed = _mixed(hashed[:-step], hashed[step:])
        size += step
    inside = text[: len(hashed)] == text[window - 1 :]
    starts = np.flatnonzero(inside)
    starts = starts[_recurring(_mixed(hashed[starts], text[starts]))]
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    return np.cumsum(covered[:-1]) > 0


class Rule(NamedTuple):
    """Words that two parts make up: where they begin everywhere, and at the first of those places begin their second part and end."""

    places: np.ndarray
    middle: int
    end: int


def _winners(rank: np.ndarray) -> np.ndarray:
    """Places that rank above their neighbours; of a row of equals that does, every other one from the left. Below 0 none wins."""
    place = np.arange(len(rank))
    before, after = np.concatenate([[-1], rank[:-1]]), np.concatenate([rank[1:], [-1]])
    first = np.maximum.accumulate(np.where(rank != before, place, 0))
    last = np.minimum.accumulate(np.where(rank != after, place, len(rank) - 1)[::-1])[::-1]
    return np.flatnonzero((rank >= 0) & (before[first] < rank) & (after[last] < rank) & ((place - first) % 2 == 0))


def compress(words: np.ndarray, stretch: np.ndarray, shortest: int) -> list[Rule]:
    """Rules of a grammar for the words, those with at least `shortest` words. `stretch` numbers the stretches that words stand in.

    Each round replaces every pair that occurs again, unless it overlaps a more frequent one.
    When no pair does, neighbours are joined as they come, until each stretch is one symbol.
    """
    rules, chance = [], np.random.default_rng(0)
    symbol, at, end = words.astype(np.int64), np.arange(len(words)), np.arange(1, len(words) + 1)
    fresh = int(words.max(initial=0)) + 1
    while (joined := stretch[at[:-1]] == stretch[at[1:]]).any():
        pairs, pair, count = np.unique(symbol[:-1][joined] << 32 | symbol[1:][joined], return_inverse=True, return_counts=True)
        rank = np.full(len(joined), -1)
        # Pairs that are equally frequent rank at random, so that a row of them is replaced in few rounds.
        order = count * len(pairs) + chance.permutation(len(pairs))
        rank[joined] = np.where(count > 1, order, -1)[pair] if count.max() > 1 else 0
        chosen = _winners(rank)
        number = np.zeros(len(joined), np.int64)
        number[joined] = pair
        number = np.unique(number[chosen], return_inverse=True)[1]

        start, middle, stop = at[chosen], at[chosen + 1], end[chosen + 1]
        long = np.flatnonzero(stop - start >= shortest)
        long = long[np.argsort(number[long], kind="stable")]
        for same in np.split(long, np.flatnonzero(np.diff(number[long])) + 1) if len(long) else []:
            rules.append(Rule(start[same], int(middle[same[0]]), int(stop[same[0]])))

        symbol[chosen], end[chosen] = fresh + number, stop
        fresh += len(pairs)
        symbol, at, end = (np.delete(x, chosen + 1) for x in (symbol, at, end))
    return rules


def _agreement(words: list[int]) -> np.ndarray:
    """Of each place but the first, how many words from there on equal those from the beginning on."""
    size = len(words)
    found, low, high = [0] * size, 0, 0
    for i in range(1, size):
        n = 0
        if i < high:
            n = found[i - low]
            if n < high - i:
                found[i] = n
                continue
            n = high - i
        while i + n < size and words[n] == words[i + n]:
            n += 1
        found[i] = n
        if n:
            low, high = i, i + n
    return np.array(found)


def _runs_to_the_right(words: np.ndarray, middle: int, shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) that reach over the middle and have at least half of their words after it."""
    right, sure = words[middle:], shortest // 6
    # Such a run has half as much again as its period there, so its first words after the middle come again.
    again = np.ones(max(len(right) - sure, 0), bool)
    for i in range(min(sure, len(right))):
        again &= right[i + 1 : i + 1 + len(again)] == right[i]
    if not again.any():
        return []
    period = np.arange(1, min(len(right), len(words) // repeats + 1))
    after = period + _agreement(right.tolist())[period]
    backwards = words[::-1].tolist()
    before = _agreement([*backwards[len(right) :], -1, *backwards])[len(words) + 1 - period]
    long = before + after >= np.maximum(shortest, repeats * period)
    return list(zip((middle - before[long]).tolist(), (middle + after[long]).tolist(), period[long].tolist(), strict=True))


def crossing_runs(words: np.ndarray, middle: int, shortest: int, repeats: int) -> np.ndarray:
    """Runs among the words that reach over the middle, as rows of start, end and period."""
    found = _runs_to_the_right(words, middle, shortest, repeats)
    found += [(len(words) - e, len(words) - s, p) for s, e, p in _runs_to_the_right(words[::-1], len(words) - middle, shortest, repeats)]
    # Multiples of a run's period describe the same stretch.
    smallest = {}
    for start, end, period in found:
        smallest[start, end] = min(period, smallest.get((start, end), period))
    return np.array([(*stretch, period) for stretch, period in smallest.items()], np.int64).reshape(-1, 3)


def runs_of_texts(words: np.ndarray, text: np.ndarray, shortest: int, repeats: int) -> np.ndarray:
    """All runs as rows of start, end and period, by start and then period. `text` numbers the text of each word, ascending."""
    kept = np.flatnonzero(repeated_stretches(words, text, shortest - shortest // repeats))
    few = words[kept]
    stretch = np.cumsum(np.diff(kept, prepend=-2) != 1) + text[kept]  # changes where words were left out, or a text ends
    found = [np.zeros((0, 3), np.int64)]
    for rule in compress(few, stretch, shortest):
        first = int(rule.places[0])
        for run in crossing_runs(few[first : rule.end], rule.middle - first, shortest, repeats):
            found.append(run + rule.places[:, None] * [1, 1, 0])
    start, end, period = np.concatenate(found).T
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * len(words))
    whole = np.concatenate([[True], (end + period * len(words))[1:] > reach[:-1]])[: len(end)]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return np.stack([kept[start], kept[start] + end - start, period], axis=1)[order]


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values)


def collapse_runs(docs: DataFrame, shortest: int = 24, repeats: int = 3) -> DataFrame:
    """The runs of every text of `docs(doc_id, text)`, and the text without their repeats.

    Words are what stands between blanks, tabs and line ends, compared exactly. A run is a
    stretch of at least `shortest` words that repeats its smallest period at least `repeats`
    times (at least 3; the last may be cut short) and that no neighbouring word extends. Of each run only the first period stays.

    Returns a row for every row: doc_id, n_words, runs (start in words, length and period, by start and
    then period) and collapsed (the words that stay, joined by one blank; every text's white
    space is evened out like that). A null or blank text has no words and no runs. Ids may be null or repeat; other columns are not returned.
    """
    if repeats < 3 or shortest < 2 * repeats:
        raise ValueError("a run has at least 3 repeats and twice as many words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in in_pieces(batch, 1):
                split = pc.ascii_split_whitespace(pc.fill_null(rows.column(1), "").cast(pa.large_string()))
                words, text = split.flatten(), np.repeat(np.arange(len(rows)), pc.list_value_length(split).to_numpy())
                full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # white space at a text's ends leaves empty words
                words, text = words.filter(pa.array(full)), text[full]
                sizes = np.bincount(text, minlength=len(rows))
                start, end, period = runs_of_texts(words.dictionary_encode().indices.to_numpy(), text, shortest, repeats).T
                dropped = np.zeros(len(text) + 1, np.int64)
                np.add.at(dropped, start + period, 1)
                np.add.at(dropped, end, -1)
                stays = np.cumsum(dropped)[:-1] == 0
                collapsed = pc.binary_join(_lists(words.filter(pa.array(stays)), np.bincount(text[stays], minlength=len(rows))), pa.scalar(" ", pa.large_string()))
                inside = start - (np.cumsum(sizes) - sizes)[text[start]]
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (inside, end - start, period)], names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes), _lists(runs, np.bincount(text[start], minlength=len(rows))), collapsed.cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
