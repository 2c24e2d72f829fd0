"""Periodic runs, held against a plain search for them. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from mercato.llm.periodic_runs import collapse_runs, compress, runs_of_texts


def plain_runs(words, shortest, repeats):
    """Every stretch of equal words a period apart, period by period: (start, length, period)."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(shortest, repeats * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def some_words(rng):
    letters, words = rng.choice([1, 2, 3, 5, 50]), []
    while len(words) < rng.randint(0, 250):
        kind = rng.random()
        if kind < 0.3:
            words += [rng.randrange(letters) for _ in range(rng.randint(1, 30))]
        elif kind < 0.7:
            unit = [rng.randrange(letters * 3) for _ in range(rng.randint(1, 25))]
            words += (unit * 6)[: rng.randint(1, 6 * len(unit))]
        elif words:
            at = rng.randrange(len(words))
            words += words[at : at + rng.randint(1, 60)]
    return words


@pytest.mark.parametrize(("shortest", "repeats"), [(24, 3), (12, 4)])
def test_runs_match_plain_search(shortest, repeats):
    total = 0
    for seed in range(400):
        rng = random.Random(seed)
        texts = [some_words(rng) for _ in range(rng.randint(1, 6))]
        texts += texts[: rng.randint(0, 2)]
        words = np.array([w for t in texts for w in t], np.int64)
        got = runs_of_texts(words, np.repeat(np.arange(len(texts)), [len(t) for t in texts]), shortest, repeats)
        want, before = [], 0
        for t in texts:
            want += [(before + start, before + start + length, period) for start, length, period in plain_runs(t, shortest, repeats)]
            before += len(t)
        assert list(map(tuple, got.tolist())) == want, seed
        total += len(want)
    assert total > 200


def test_copies_become_one_symbol():
    passage = list(range(100))
    words = np.array([*passage, 500, *passage, 501, *passage, 502])
    rules = compress(words, np.zeros(len(words), int), 24)
    assert max((len(r.places), r.end - r.places[0]) for r in rules) == (3, 100)


def test_repeats_are_taken_out_of_texts(spark):
    rng = random.Random(3)
    unit = " ".join(f"w{i}" for i in range(9))
    texts = [None, "", " \n\t ", "one", f"a {unit}\n{unit}\r\n{unit}  b", f"{unit} {unit} w0", "no " * 30000, "x\x1fy\x85z " * 30, f"{unit} " * 2 + "w0 w1 w2 w3 w4 w5 w6 w7 W8"]
    texts += [" ".join(map(str, some_words(rng))) for _ in range(60)] + [" ".join(f"v{i}" for i in range(40000))]
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)] + [(4, texts[4], 7, "x"), (None, texts[4], 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string")
    want = Counter()
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 24, 3) if len(words) < 20000 else [(0, 30000, 1)] if words[0] == words[1] else []
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        want[i, len(words), tuple(runs), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    got = collapse_runs(docs.repartition(3))
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in got.collect()) == want
    assert collapse_runs(docs.where("false")).collect() == []
