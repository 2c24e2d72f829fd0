"""Operators on texts, held against brute force, round trips and held-out rows. All texts are made up."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mercato.llm import (
    byte_bpe,
    decontamination,
    fingerprints,
    language_id,
    line_dedup,
    lookup,
    sampling,
    simhash,
    substring_dedup,
    token_files,
    toxicity,
)
from mercato.llm.stored import new_folder

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of vocabularies")
SYLLABLES = "ba co du fe gi lo mu na pe ri".split()


def words(seed, n):
    pick = np.random.default_rng(seed).integers(0, 10, (n, 3))
    return ["".join(SYLLABLES[i] for i in row) for row in pick]


def corpus():
    """Odd rows: null, empty, blank, one word, copies, near copies, repeated ids, a very long text."""
    texts = [" ".join(words(i, 60)) for i in range(8)]
    shared = " ".join(words(99, 30))
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(10, None), (11, ""), (12, " \n\t "), (13, "bafe"), (14, texts[0]), (15, texts[1].replace("ba", "Ba", 1)), (15, texts[2]),
             (16, f"{texts[3]}\n{shared}\n\n{texts[4]}"), (17, f"{shared}\n{shared} x"), (18, "\n".join([" ".join(words(7, 9))] * 300)),
             (19, " ".join(words(5, 20000))), (20, "é ü – 漢字 ’s it's  two  spaces"), (None, texts[0]), (21, "\x1fa\x85b c")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "x") for i, t in corpus()], "doc_id long, text string, lang string, score string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_repeated_passages_match_brute_force(docs, none):
    rows = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in corpus()]
    first = {}
    for i, w in rows:
        for a in range(len(w) - 19) if i is not None else ():
            key = tuple(w[a : a + 20])
            first[key] = min(first.get(key, (i, a)), (i, a))
    want = Counter()
    for i, w in rows:
        gone = {a + k for a in range(len(w) - 19) if i is not None and first[tuple(w[a : a + 20])] < (i, a) for k in range(20)}
        want[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    assert Counter(map(tuple, substring_dedup.remove_repeated_passages(docs).collect())) == want
    assert substring_dedup.remove_repeated_passages(none).count() == 0


def test_a_passage_that_differs_in_one_word_stays(spark):
    # the 64-bit hashes of the two words agree in their lower half
    assert (np.diff(substring_dedup.word_codes("w308851 w349479").astype("<u4")) == 0).all()
    rest = " ".join(words(21, 19))
    texts = [f"w308851 {rest}", f"w349479 {rest}", f"w308851 {rest}", f"{rest} w308851", f"{rest} w349479"]
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in got.collect()} == {0: 0, 1: 0, 2: 20, 3: 0, 4: 0}


def test_near_duplicates_match_brute_force(docs, none):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    value = {r.fingerprint for r in got}
    group = {v: {v} for v in value}
    for a in value:
        for b in value:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for v in group[b]:
                    group[v] = group[a]
    for r in got:
        assert r.component_id == min(x.doc_id for x in got if x.fingerprint in group[r.fingerprint] and x.doc_id is not None)
    assert simhash.near_duplicates(none).count() == 0


def test_repeated_lines_match_brute_force(docs, none):
    lines = sorted((i, n, frozenset(x.split()), x) for i, t in corpus() if i is not None and t for n, x in enumerate(t.split("\n")) if x.split())
    gone = Counter()
    for i, n, w, _ in lines:
        gone[i] += any((j, m) < (i, n) and len(w & v) >= 0.8 * len(w | v) - 1e-9 for j, m, v, _ in lines)
    got = line_dedup.remove_repeated_lines(docs).collect()
    found = Counter()
    for r in got:
        found[r.doc_id] += r.n_removed
    assert len(got) == docs.count() and +found == +gone
    assert [r.text for r in got if r.doc_id == 10] == [None]
    assert line_dedup.remove_repeated_lines(none).count() == 0


def removed_lines(rows):
    """How many lines each text loses, by comparing all lines with all earlier ones."""
    lines = sorted((i, n, frozenset(x.split())) for i, t in rows for n, x in enumerate(t.split("\n")))
    gone = Counter()
    for k, (i, _, w) in enumerate(lines):
        gone[i] += any(len(w & v) >= 0.8 * len(w | v) - 1e-9 for _, _, v in lines[:k])
    return gone


@pytest.mark.parametrize("few", [1, 4, 100])
def test_repeated_lines_under_frequent_and_other_words(spark, monkeypatch, few):
    """Families of near-equal lines are found whether their words count as frequent or not."""
    monkeypatch.setattr(line_dedup, "_FEW", few)
    rng, rows = np.random.default_rng(3), []
    for i in range(60):
        lines = [words(i % 12, 20), words(1000 + i, 12)]
        for at in rng.integers(0, 20, i % 5):
            lines[0][at] = f"other{rng.integers(0, 9)}"
        rows.append((i, "\n".join(map(" ".join, lines))))
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {i: removed_lines(rows)[i] for i, _ in rows}


def test_texts_of_long_unlike_lines_are_not_compared(spark, monkeypatch):
    """Long lines share some rare words by chance; that alone must not have their texts fetched."""
    chosen = random.Random(1)
    words = [f"w{i}" for i in range(600)]
    rows = [(i, " ".join(chosen.sample(words, 150))) for i in range(60)]
    compared, verified = [], line_dedup._verified

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(line_dedup, "_verified", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert line_dedup.remove_repeated_lines(docs).where("n_removed > 0").count() == 0
    assert compared and not any(compared)


def test_repeated_lines_are_found_in_little_space(spark):
    """The lines' rare words are dealt out once, not once for every comparison."""
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {str(files.apply(i)): files.apply(i).length() for i in range(files.size())}

    lines = np.random.default_rng(5).integers(0, 40_000, (600, 10, 60)).tolist()
    rows = [(i, "\n".join(" ".join(f"word{n}" for n in line) for line in text)) for i, text in enumerate(lines)]
    docs, before = spark.createDataFrame(rows, "doc_id long, text string").checkpoint(), shuffled()
    assert line_dedup.remove_repeated_lines(docs).where("n_removed > 0").count() == 0
    used = sum(size for name, size in shuffled().items() if name not in before)
    assert used < sum(len(t) for _, t in rows)


def test_repeated_lines_are_set_aside_once_for_all_comparisons(spark, monkeypatch):
    """Only the first line of each word set is looked up by its words, and no row is passed through a filter of fixed size for that."""
    split = []

    def counted(rows, keys, key):
        split.append(rows.count())
        return lookup.without(rows, keys, key)

    monkeypatch.setattr(line_dedup, "without", counted)
    lines = [" ".join(words(i, 12)) for i in range(400)]
    docs = spark.createDataFrame([(i, f"{lines[i % 400]}\n{lines[i * 7 % 400]}\n \t\n") for i in range(800)], "doc_id long, text string")
    assert docs.count() == 800 and line_dedup.remove_repeated_lines(docs).agg(F.sum("n_removed")).first()[0] == 1600 - 400
    assert sum(split) == 0


def test_benchmark_items_in_documents(spark, docs, none):
    items = [(1, " ".join(words(0, 60)[10:40])), (2, " ".join(words(0, 60)[10:30] + words(500, 10))), (3, None), (4, ""), (5, "BAFE"),
             (6, " ".join(words(5, 20000)[9000:9014]))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_contamination(docs, bench).collect()}
    assert got == {(0, 1), (14, 1), (13, 5), (19, 6)}
    kept = decontamination.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4
    assert decontamination.find_contamination(none, bench).count() == 0
    assert decontamination.remove_contaminated(docs, bench.where("false")).count() == docs.count()


def test_white_space_at_the_ends_is_no_word(spark):
    """A benchmark item that ends in a newline, and lines that end in a carriage return."""
    item, text = words(700, 6), words(701, 40)
    texts = spark.createDataFrame([(1, " ".join(text[:20] + item + text[20:]))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item) + "\n"), (2, "\t" + " ".join(item))], "item_id long, text string")
    assert {(r.item_id, r.containment) for r in decontamination.find_contamination(texts, bench).collect()} == {(1, 1.0), (2, 1.0)}

    # Seven of nine words are shared, less than 0.8.
    lines = "a b c d e f g h\r\na b c d e f g i\r\na b c d e f g h\r\n"
    got = line_dedup.remove_repeated_lines(spark.createDataFrame([(1, lines)], "doc_id long, text string")).collect()
    assert [(r.text, r.n_removed) for r in got] == [("a b c d e f g h\r\na b c d e f g i\r\n", 1)]


def test_short_benchmark_items_inside_longer_texts(spark):
    text, bench = words(702, 40), "item_id long, text string"
    texts = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text[8:10])), (3, " ".join(text[::-1]))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(text[7:10])), (2, " ".join(text[8:10])), (3, " ".join(text[36:]))], bench)
    got = {(r.doc_id, r.item_id) for r in decontamination.find_contamination(texts, items).collect()}
    assert got == {(1, 1), (1, 2), (1, 3), (2, 2)}


def test_samples_rank_few_rows(spark):
    rows = spark.range(40000).selectExpr("id", "IF(id % 4 = 0, NULL, id % 2) AS label")
    order = {label: [r.id for r in rows.where(F.col("label").eqNullSafe(F.lit(label))).orderBy(F.xxhash64("id")).limit(1500).collect()] for label in (None, 0, 1)}
    got = sampling.sample_per_group(rows, "label", "id", 1500).collect()
    assert Counter((r.label, r.id) for r in got) == Counter((label, i) for label, ids in order.items() for i in ids)
    assert sampling.lowest_ranges(rows, "label", "id", 1500).count() < 3 * 1500 + 100


def test_fingerprints_count_many_repeats():
    """A line repeated until its shingles no longer fit 16 bits, then with a third of it replaced."""
    line = "one two three\n"
    a, b = fingerprints.fingerprint(line * 45000), fingerprints.fingerprint(line * 30000 + "four five six\n" * 15000)
    assert fingerprints.likeness(a, b) == pytest.approx(2 / 3, abs=0.01)


def test_fingerprints_add_up():
    a, b = "one two three\nfour five six", "seven eight"
    both = fingerprints.add(fingerprints.fingerprint(a), fingerprints.fingerprint(b))
    assert both == fingerprints.fingerprint(f"{b}\nfour five six\none two three")
    assert fingerprints.subtract(both, fingerprints.fingerprint(b)) == fingerprints.fingerprint(a)
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("")


def test_edited_texts_follow_the_next_document(spark, docs, none):
    rows = sorted(((i, t) for i, t in corpus()), key=lambda x: (x[0] is None, -(x[0] or 0), x[1] or ""))
    want = Counter()
    for at, (i, t) in enumerate(rows):
        text, other = t or "", rows[(at + 1) % len(rows)][1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + other[:cut]
        want[i, len(text), fingerprints.fingerprint(text).hex(), fingerprints.fingerprint(edited).hex(), hashlib.sha256(edited.encode()).hexdigest()] += 1
    got = fingerprints.compare_with_next(docs, new_folder(spark, "test")).collect()
    assert Counter((r.doc_id, r.n_chars, r.fingerprint, r.edited_fingerprint, r.edited_sha256) for r in got) == want
    assert next(r.near_edited for r in got if r.doc_id == 7) == pytest.approx(2 / 3, abs=0.2)
    assert fingerprints.compare_with_next(none, new_folder(spark, "test")).count() == 0


def test_languages_and_toxicity_on_held_out_rows(spark, none):
    """Two invented languages with other syllables; toxic texts hold one of two invented insults now and then."""
    rng = np.random.default_rng(3)
    rows, labels = [], []
    for i in range(400):
        text = words(i, 40) if i % 2 else [w[::-1] for w in words(i, 40)]
        toxic = i % 5 == 0
        for at in rng.integers(0, 40, 3) if toxic else ():
            text[at] = ("zorgle", "vexwit")[at % 2]
        rows.append((i, " ".join(text), ("ab", "ba")[i % 2]))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "ab"), (902, "12 34", "ab")], "doc_id long, text string, lang string")
    trees = language_id.fit_languages(docs.where("doc_id < 300"))
    got = {r.doc_id: r for r in language_id.identify_languages(docs, trees).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[300:]]) > 0.95
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}

    marked = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, marked.where("doc_id < 300"))
    scores = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i].score >= 0.7) == bool(toxic) for i, toxic in labels[300:])
    assert scores[900].passages == [] and scores[900].score == scores[901].score < 0.7
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, marked)).count() == 0


def test_toxic_segments_match_brute_force():
    for seed in range(30):
        scores = np.random.default_rng(seed).integers(-4, 4, 25).astype(float)
        best = max(scores[a:b].sum() for a in range(25) for b in range(a + 1, 26))
        found = toxicity.segments(scores)
        assert max(s for _, _, s in found) == best
        assert all(scores[a:b].sum() == s for a, b, s in found)


@needs_tokenizers
def test_byte_bpe_ids_and_round_trip(docs, none):
    import tiktoken

    vocabulary = byte_bpe.read_vocabulary(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"))
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    got = byte_bpe.encode(docs, vocabulary)
    assert Counter((r.doc_id, tuple(r.ids)) for r in got.collect()) == Counter((i, tuple(other.encode_ordinary(t or ""))) for i, t in corpus())
    decoded = byte_bpe.decode(got, vocabulary).collect()
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in decoded) == Counter((i, t or "") for i, t in corpus())
    assert byte_bpe.encode(none, vocabulary).count() == 0


def test_tokens_of_id_lists_are_joined():
    """Null and empty lists, a slice of a column, and numbers that no token has."""
    tokens = byte_bpe.Vocabulary({b"a": 0, b"bc": 1, b"\xff": 3}).tokens
    lists = pa.array([[3], [0, 1, 1], None, [], [1, 0]], pa.list_(pa.int32()))
    assert byte_bpe.join_tokens(lists, tokens).to_pylist() == [b"\xff", b"abcbc", b"", b"", b"bca"]
    assert byte_bpe.join_tokens(lists[1:4], tokens).to_pylist() == [b"abcbc", b"", b""]
    assert byte_bpe.join_tokens(lists[2:4], tokens).to_pylist() == [b"", b""]
    assert byte_bpe.join_tokens(lists[:0], tokens).to_pylist() == []
    for unknown in (2, 4, -1):
        with pytest.raises((ValueError, IndexError)):
            byte_bpe.join_tokens(pa.array([[0, unknown]], pa.list_(pa.int32())), tokens)


@needs_tokenizers
def test_pipeline_decodes_what_it_encodes(spark, docs):
    got = corpus_pipeline.encode(spark, docs.withColumn("source", F.lit("x")), "").collect()
    assert len(got) == docs.count() and all(r.lossless and r.n_tokens == len(r.ids) for r in got)


@needs_tokenizers
def test_token_files_round_trip(spark, docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    usable = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    model, folder = token_files.TokenizerModel(path), new_folder(spark, "test")
    token_files.write_token_files(usable, model, folder, end_id=2)
    start, plain = 0, Tokenizer.from_file(path)
    texts = dict(map(tuple, usable.select("doc_id", "text").collect()))
    for r in sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.doc_id):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, ids) == (start, plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2])
        start += len(ids)
    token_files.write_token_files(none, model, folder := new_folder(spark, "test"), end_id=2)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_packed_blocks():
    for ids in ([], [7], [5] * 300, [*range(127), 1 << 31, 3], np.random.default_rng(0).integers(0, 1 << 32, 1000).tolist()):
        assert token_files.unpack(token_files.pack(np.array(ids, np.uint32))).tolist() == ids
