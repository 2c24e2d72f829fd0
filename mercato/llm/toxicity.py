"""Toxicity by maximum-scoring segments.

A token scores the log of how much likelier it is in toxic than in clean texts, under a
Dirichlet prior that shrinks rare tokens towards the corpus average. A linear scan over a
text's scores finds every maximal segment: the passages whose total no longer or shorter cut
would raise. How high a total clean text reaches by chance follows an extreme-value
distribution, which turns totals into surprise at the text's length. A logistic curve fitted
on the labelled texts turns the surprise of all passages into a score from 0 to 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.sampling import sample_per_group

_WORD = re.compile(r"[^\W_]+")
#: Words not seen in the examples are scored by their first letters, so new compounds of a known word count.
_STEM = 5
#: What each ordinary token takes off a segment: toxic words this far apart no longer join.
_STEP = 0.1
#: Distinct words a Python worker remembers before it starts afresh.
_REMEMBERED = 250_000


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _stem(word: str) -> str:
    return f"{word[:_STEM]}~"


class _Scores(dict):
    """Scores by word; a word not learned gets its stem's score."""

    def __init__(self, learned: dict[str, float]):
        super().__init__(learned)
        self.learned = learned

    def __missing__(self, word: str) -> float:
        if len(self) > len(self.learned) + _REMEMBERED:
            self.clear()
            self.update(self.learned)
        self[word] = found = self.learned.get(word, self.learned.get(_stem(word), -_STEP))
        return found


def token_scores(toxic: np.ndarray, clean: np.ndarray, prior: float = 300.0, least_odds: float = 3.0, least_z: float = 4.0) -> np.ndarray:
    """Log-odds of tokens seen so often in toxic and in clean texts.

    `prior` is the weight of the corpus average, in tokens. Log-odds under `least_odds`, or
    within `least_z` deviations of none, count as none: a language or a topic that toxic texts
    are somewhat fonder of must not add up over a long text.
    """
    every = np.array([toxic.sum(), clean.sum()])
    shared = prior * (toxic + clean) / every.sum()
    in_toxic, in_clean = toxic + shared, clean + shared
    odds = np.log(in_toxic / (every[0] + prior)) - np.log(in_clean / (every[1] + prior))
    z = odds / np.sqrt(1 / in_toxic + 1 / in_clean)
    # A token of toxic texts alone has a wide error: it counts if chance would hardly put it all there.
    alone = (toxic * np.log(every[0] / every.sum()) < np.log(1e-8)) & (clean == 0)
    return np.where((odds >= least_odds) & ((z >= least_z) | alone), odds, 0.0) - _STEP


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal scoring segment (start, end, total), by a linear scan over the positive scores."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []  # start, end, total before, total after
    for at in np.flatnonzero(scores > 0).tolist():
        start, before, after = at, total[at], total[at + 1]
        # A new piece joins the nearest earlier one that starts lower, if it ends higher than that one.
        skipped = len(found)
        while skipped and found[skipped - 1][2] >= before:
            skipped -= 1
        while skipped and found[skipped - 1][3] < after:
            start, before = found[skipped - 1][0], found[skipped - 1][2]
            del found[skipped - 1 :]
            skipped = len(found)
            while skipped and found[skipped - 1][2] >= before:
                skipped -= 1
        found.append((start, at + 1, before, after))
    return [(a, b, float(high - low)) for a, b, low, high in found]


class ToxicityModel:
    """Token scores, the decay of chance totals, and the curve from surprise to score."""

    def __init__(self, learned: dict[str, float], decay: float, curve: tuple[float, float] = (0.0, 1.0)):
        self.learned, self.decay, self.curve = learned, decay, curve
        self._scores: _Scores | None = None

    def passages(self, text: str | None) -> list[tuple[int, int, float]]:
        """The maximal segments as (first word, word after the last, surprise).

        Surprise is the negative log of how many such segments a clean text of this length would hold.
        """
        if self._scores is None:
            self._scores = _Scores(self.learned)
        words = _words(text)
        scores = np.fromiter(map(self._scores.__getitem__, words), float, len(words))
        return [(a, b, self.decay * s - np.log(len(words))) for a, b, s in segments(scores)]

    def evidence(self, found: list[tuple[int, int, float]]) -> float:
        """Surprise of the best passage and of every other that chance doesn't explain."""
        surprise = sorted((s for _, _, s in found), reverse=True)
        return surprise[0] + sum(max(0.0, s) for s in surprise[1:]) if surprise else -10.0

    def score(self, evidence: np.ndarray) -> np.ndarray:
        at, slope = self.curve
        return 1 / (1 + np.exp(-np.clip(slope * (np.clip(evidence, -10, 50) - at), -50, 50)))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_scores": None}


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive solution of sum(share * exp(decay * score)) = 1, by halving."""
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(np.minimum(middle * scores, 700))).sum() < 1 else (low, middle)
    return low


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of y on x with a small ridge, by Newton's method: (x of score one half, slope)."""
    a, b = 0.0, 0.1
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a + b * x, -50, 50)))
        w = p * (1 - p)
        slope = np.array([(y - p).sum() - 1e-2 * a, ((y - p) * x).sum() - 1e-2 * b])
        curve = np.array([[w.sum() + 1e-2, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 1e-2]])
        step = np.linalg.solve(curve, slope)
        a, b = a + np.clip(step[0], -2, 2), b + np.clip(step[1], -1, 1)
    b = max(b, 1e-3)
    return float(-a / b), float(b)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 5000) -> ToxicityModel:
    """Learn from `docs(doc_id, text)` and `labels(doc_id, toxic)`, at most `per_label` texts of each label.

    Rows without text or label are passed over. With fewer than one text of either label the
    model knows no token and scores every text alike. The driver receives the counts of
    tokens with at least two contexts and one number for each sampled text.

    A token counts once for each different word before it, so that many copies of one toxic
    text don't make its ordinary words toxic.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    chosen = sample_per_group(usable, "toxic", "doc_id", per_label)
    # Broadcast: at most two times per_label rows.
    examples = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, rows in batch.groupby("toxic"):
                seen: set = set()
                for words in map(_words, rows["text"]):
                    seen.update(zip(words, ["", *words], strict=False))
                seen |= {(_stem(word), before) for word, before in seen}
                token, before = zip(*seen, strict=True) if seen else ((), ())
                yield pd.DataFrame({"token": token, "before": [crc32(x.encode()) for x in before], "toxic": int(toxic)})

    counts = (
        examples.mapInPandas(contexts, "token string, before long, toxic int").distinct().groupBy("token")
        .agg(F.sum("toxic").cast("double").alias("toxic"), F.sum(1 - F.col("toxic")).cast("double").alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= 2).toPandas()
    )
    words = counts[~counts["token"].str.endswith("~")]
    if not (words["toxic"].sum() and words["clean"].sum()):
        return ToxicityModel({}, 1.0, (0.0, 0.1))
    scores = pd.concat([pd.Series(token_scores(x["toxic"].to_numpy(), x["clean"].to_numpy()), x["token"])
                        for x in (words, counts.drop(words.index))])
    # How often clean text has each token; one seen in toxic texts only may still turn up.
    share = words["clean"].to_numpy() + words["toxic"].to_numpy() / len(words)
    decay = _decay(scores.to_numpy()[: len(words)], share / share.sum())
    model = ToxicityModel(scores.to_dict(), decay)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            model = shared.value
            yield pd.DataFrame({"toxic": batch["toxic"], "x": [model.evidence(model.passages(t)) for t in batch["text"]]})

    seen = examples.mapInPandas(weigh, "toxic int, x double").toPandas()
    model.curve = _curve(np.clip(seen["x"].to_numpy(), -10, 50), seen["toxic"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each whole text of `docs(doc_id, text)`: (doc_id, score, passages).

    passages holds each toxic segment that chance doesn't explain: its first word, the word
    after its last, and its surprise. A text without words, or null, has none and gets the
    lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            model = shared.value
            found = [model.passages(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "score": model.score(np.array([model.evidence(x) for x in found], float)),
                "passages": [[{"start": a, "end": b, "surprise": s} for a, b, s in x if s > 0] for x in found],
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, score double, passages array<struct<start: int, `end`: int, surprise: double>>")
