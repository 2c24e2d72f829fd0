"""Language identification by prediction by partial matching.

Each language has a variable-order byte context tree: counts of which byte followed each
context of 0 to `order` bytes in sample texts. A text's code length under a language is the
sum over its bytes of the cost in the longest known context; a byte that is new there pays
the escape probability and is coded in the next shorter context. The statistics are frozen
after fitting, so a byte's cost depends only on the `order` bytes before it. Costs of all
sampled contexts are therefore worked out once and looked up; unseen ones walk the tree.
The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.sampling import sample_per_group

UNDETERMINED = "und"
#: Texts are cut into pieces of this many bytes, each with its context before it.
PIECE = 1 << 20
#: Bytes scored together, which bounds a task's memory whatever the length of a text.
BLOCK = 1 << 21


def _grams(buffer: bytes, order: int) -> np.ndarray:
    """The code of each byte with the `order` bytes before it; buffer starts with `order` bytes of context."""
    padded = buffer + b"\0" * 8
    windows = np.ndarray((len(buffer) - order,), ">u8", padded, 0, (1,))
    return windows.astype(np.uint64) >> np.uint64(8 * (7 - order))


def _pieces(texts: list[str | None], order: int) -> Iterator[tuple[int, bytes]]:
    start = b"\n" * order
    for i, text in enumerate(texts):
        data = start + (text or "").encode()
        for at in range(0, len(data) - order, PIECE):
            yield i, data[at : at + PIECE + order]


class ContextTrees:
    """Frozen statistics of every language; `cost` gives code lengths in bits."""

    def __init__(self, order: int, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        """counts: per language the distinct grams of order + 1 bytes and how often each occurred."""
        self.order, self.languages = order, sorted(counts)
        self.levels = [self._levels(*counts[x]) for x in self.languages]
        known = [counts[x][0].astype(np.uint64) for x in self.languages]
        self.known = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
        self.known_cost = self._walk(self.known)
        self._index: pd.Index | None = None

    def _levels(self, grams: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        levels = []
        for k in range(self.order, -1, -1):
            symbols, at = np.unique(grams.astype(np.uint64) & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
            seen = np.bincount(at, n)
            contexts, at = np.unique(symbols >> np.uint64(8), return_inverse=True)
            total, distinct = np.bincount(at, seen), np.bincount(at)
            levels.append((symbols, np.log2((total + distinct)[at] / seen), contexts, np.log2((total + distinct) / distinct)))
        return levels

    def _walk(self, grams: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each gram, per language, from the longest context down."""

        def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return at, keys[at] == wanted

        cost = np.zeros((len(grams), len(self.languages)), np.float32)
        for column, levels in enumerate(self.levels):
            left = np.arange(len(grams))
            for k, (symbols, bits, contexts, escape) in zip(range(self.order, -1, -1), levels, strict=True):
                gram = grams[left] & np.uint64((1 << 8 * (k + 1)) - 1)
                at, hit = find(symbols, gram)
                cost[left[hit], column] += bits[at[hit]]
                left, gram = left[~hit], gram[~hit]
                at, hit = find(contexts, gram >> np.uint64(8))
                cost[left[hit], column] += escape[at[hit]]
            cost[left, column] += 8  # never seen in any context: one of 256 bytes
        return cost

    def cost(self, grams: np.ndarray) -> np.ndarray:
        if self._index is None:
            self._index = pd.Index(self.known)
        at = self._index.get_indexer(grams)
        found = self.known_cost[at]
        if (new := np.flatnonzero(at < 0)).size:
            distinct, back = np.unique(grams[new], return_inverse=True)
            found[new] = self._walk(distinct)[back]
        return found

    def code_lengths(self, texts: list[str | None]) -> np.ndarray:
        """Bits of each whole text under each language."""
        total = np.zeros((len(texts), len(self.languages)))
        held: list[tuple[int, bytes]] = []

        def flush() -> None:
            buffer, order = b"".join(x for _, x in held), self.order
            grams = _grams(buffer, order)
            ends = np.cumsum([len(x) for _, x in held])
            starts = ends - [len(x) for _, x in held]
            cost = self.cost(grams)
            # Where one piece ends and the next begins, `order` grams reach over the border.
            for border in ends[:-1]:
                cost[border - order : border] = 0
            np.add.at(total, [i for i, _ in held], np.add.reduceat(cost, starts, axis=0, dtype=np.float64))
            held.clear()

        size = 0
        for i, piece in _pieces(texts, self.order):
            held.append((i, piece))
            size += len(piece)
            if size >= BLOCK:
                flush()
                size = 0
        if held:
            flush()
        return total


def _count_grams(order: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for _, piece in _pieces(list(rows["text"]), order):
                    grams, n = np.unique(_grams(piece, order), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    return count


def fit_languages(examples: DataFrame, per_language: int = 400, order: int = 4) -> ContextTrees:
    """Fit context trees on `examples(doc_id, text, lang)`, at most `per_language` whole texts each.

    Rows without text or language are passed over. What reaches the driver is the counts of
    distinct grams, bounded by the sample.
    """
    if not 1 <= order <= 6:
        raise ValueError("order must be 1 to 6")
    usable = examples.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = sample_per_group(usable.select("doc_id", "lang"), "lang", "doc_id", per_language).select("doc_id").distinct()
    counts = (
        usable.join(chosen, "doc_id", "left_semi").select("lang", "text")
        .mapInPandas(_count_grams(order), "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    return ContextTrees(order, {
        lang: (rows["gram"].to_numpy().astype(np.uint64), rows["n"].to_numpy().astype(float))
        for lang, rows in counts.groupby("lang")
    })


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add `lang_pred` and `score` to `docs(doc_id, text)`; returns (doc_id, lang_pred, score).

    score is the winner's share of the probability that all languages give the text. A text
    that is null or has no letter gets `und` and score 0, as does any text when no language
    was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = model.value
        names = np.array([*trees.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            out = batch[["doc_id"]].copy()
            if not trees.languages:
                yield out.assign(lang_pred=UNDETERMINED, score=0.0)
                continue
            bits = trees.code_lengths(list(batch["text"]))
            best = bits.argmin(axis=1)
            score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            known = batch["lettered"].to_numpy(bool)
            yield out.assign(lang_pred=names[np.where(known, best, -1)], score=np.where(known, score, 0.0))

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInPandas(
        predict, f"doc_id {kind}, lang_pred string, score double")
