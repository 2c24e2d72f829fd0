"""Removal of lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words. Words are ordered from rare to common over the whole corpus.
Two sets of Jaccard similarity t or more must share a word among the first few of each, so
only those few are looked up; the place of the shared word and the two sizes bound how much
more the sets can share, and drop most pairs. What is left is verified on the words themselves.

Large families of near-equal lines never meet pair by pair: under a word that many lines have,
each is first compared with the earliest of them, and most are settled there. Other words have
few lines, which are dealt out once and paired with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.lookup import Maybe, bucket, fixed_table, without
from mercato.llm.stored import stored

#: Places in the table of how common words are.
_PLACES = 1 << 17
#: Lines that may all be paired with each other under a word.
_FEW = 300
#: Longs in the sketch that pairs are filtered by before their texts are fetched.
_WIDE = 4


def _words(line: Column) -> Column:
    # White space at either end, such as a carriage return, leaves an empty word there.
    return F.array_remove(F.split(line, r"\s+"), "")


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line) of all lines."""
    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _line_mark(line_no: Column, line: Column) -> Column:
    """Tells a document's line by its number and text, should two rows share a doc_id."""
    return F.xxhash64(line_no, line)


def _word_sets(lines: DataFrame, similarity: float) -> DataFrame:
    """Per line: a hash and the size of its word set, its rare words, and a 64-bit parity sketch."""
    counts = lines.select(F.explode(_words(F.col("line"))).alias("word")).groupBy(bucket(F.col("word"), _PLACES).alias("place")).count()
    common = fixed_table(counts.select("place", (F.log2("count") * 8).cast("int").alias("grade")), "place", "grade", _PLACES)

    def code(word: Column) -> Column:
        """Rare words first, by their place's grade; the other bits tell words apart."""
        grade = F.get("common", word.bitwiseAND(F.lit(_PLACES - 1)).cast("int"))
        return F.shiftleft(grade, 53).bitwiseOR(F.shiftrightunsigned(word, 11))

    hashes = F.array_distinct(F.transform(_words(F.col("line")), lambda word: F.xxhash64(word)))
    sets = lines.withColumn("common", common).select(
        F.struct("doc_id", "line_no").alias("at"), _line_mark(F.col("line_no"), F.col("line")).alias("mark"),
        F.sort_array(F.transform(hashes, code)).alias("words"))
    size = F.size("words")
    parity = F.aggregate("words", F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)).cast("int"))))
    rare = F.slice("words", 1, size - F.ceil(size * similarity - 1e-9).cast("int") + 1)
    # Half a word's hash will do to bring lines together; their words are verified.
    return sets.select(
        "at", "mark", F.xxhash64("words").alias("set"), size.alias("size"), parity.alias("parity"),
        F.transform(rare, lambda word: word.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")).alias("rare"))


def _candidates(later: DataFrame, earlier: DataFrame, similarity: float) -> DataFrame:
    """Pairs of lines that share a rare word and pass the length, positional and parity filters."""
    a, b = later.alias("a"), earlier.alias("b")
    both = F.col("a.size") + F.col("b.size")
    least_shared = F.ceil(both * (similarity / (1 + similarity)) - 1e-9)
    return a.join(b, F.col("a.word") == F.col("b.word")).where(
        (F.col("b.at") < F.col("a.at"))
        & (F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * similarity - 1e-9)
        & (F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")) >= least_shared)
        & (F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity"))) <= both - 2 * least_shared)
    ).select(F.col("a.at").alias("later"), F.col("b.at").alias("earlier")).distinct()


def _with_ends(pairs: DataFrame, lines: DataFrame, *steps: Column) -> DataFrame:
    """The pairs with a value of the later line as a, and of the earlier as b.

    The value is what the last of `steps` makes of the one before, called `value`, and the first of `line`.
    """
    ends = pairs.select(F.explode(F.array("earlier", "later")).alias("at"))
    # The lines at either end of the pairs, or a few more.
    known = Maybe(ends, "at").holds(lines.select(F.struct("doc_id", "line_no").alias("at"), "line"), "at").where("held")
    for step in steps:
        known = known.select("at", step.alias("value"))
    return pairs.join(known.toDF("earlier", "b"), "earlier").join(known.toDF("later", "a"), "later")


def _likely(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs that pass the parity filter with more bits as well.

    In long lines every bit of the short sketch is as good as random. Most pairs of them end
    here, at a few bytes each; otherwise each would take a line's text along.
    """
    hashes = F.transform(F.array_distinct(_words(F.col("line"))), lambda word: F.xxhash64(word))

    def parity(part: int) -> Column:
        mine = F.filter("value", lambda w: F.shiftright(w, 6).bitwiseAND(F.lit(_WIDE - 1)) == part)
        return F.aggregate(mine, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)).cast("int"))))

    sketch = F.struct(F.size("value").alias("size"), *[parity(i).alias(f"p{i}") for i in range(_WIDE)])
    both = F.col("a.size") + F.col("b.size")
    differ = sum((F.bit_count(F.col(f"a.p{i}").bitwiseXOR(F.col(f"b.p{i}"))) for i in range(_WIDE)), F.lit(0))
    allowed = both - 2 * F.ceil(both * (similarity / (1 + similarity)) - 1e-9)
    return _with_ends(stored(pairs, "line_pairs"), lines, hashes, sketch).where(differ <= allowed).select("later", "earlier").distinct()


def _verified(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The later lines (at, mark) of the pairs whose word sets are in fact similar."""
    found = _with_ends(stored(pairs, "line_pairs"), lines, F.col("line"))
    a, b = F.array_distinct(_words(F.col("a"))), F.array_distinct(_words(F.col("b")))
    shared = F.size(F.array_intersect(a, b))
    similar = shared >= (F.size(a) + F.size(b) - shared) * similarity - 1e-9
    return found.where(similar).select(F.col("later").alias("at"), _line_mark(F.col("later.line_no"), F.col("a")).alias("mark")).distinct()


def _first_of_each(sets: DataFrame) -> DataFrame:
    """The earliest line of each word set, and how many lines have the set."""
    line = F.struct("at", "size", "parity", "rare")
    return sets.groupBy("set").agg(F.min(line).alias("x"), F.count("*").alias("n")).select("set", "x.*", "n")


def _copies(sets: DataFrame, first: DataFrame) -> DataFrame:
    """(at, mark) of the lines whose word set equals that of an earlier line."""
    several = first.where("n > 1").select("set", F.col("at").alias("first"))
    may_repeat = Maybe(several, "set").holds(sets.select("set", "at", "mark"), "set").where("held")
    return stored(may_repeat.join(several, "set").where("at > first").select("at", "mark"), "repeated_lines")


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The lines of `docs(doc_id, text)` whose word set is similar to that of an earlier line.

    Returns (doc_id, line_no, mark), where earlier means a smaller (doc_id, line_no). Lines
    without words, and rows without doc_id or text, have none.
    """
    lines = _lines(docs)
    # Chosen after writing, so that words aren't split twice.
    sets = stored(_word_sets(lines, similarity), "line_sets").where("size > 0")
    first = stored(_first_of_each(sets), "line_sets")
    copies = _copies(sets, first)
    # Below four words, sets are similar only if equal.
    unequal = first.where(F.col("size") >= 1 / (1 - similarity) - 1 - 1e-9)

    def by_word(lines: DataFrame) -> DataFrame:
        return lines.select("at", "size", "parity", F.posexplode("rare").alias("place", "word"))

    words = by_word(unequal)
    frequent = stored(words.groupBy("word").count().where(F.col("count") > _FEW).select("word"), "frequent_words")
    marked = Maybe(frequent, "word").holds(words, "word")
    few, many = marked.where("NOT held").drop("held"), marked.where("held").drop("held")
    pairs = stored(_likely(_candidates(few, few, similarity), lines, similarity), "line_pairs")
    leaders = many.groupBy("word").agg(F.min(F.struct("at", "size", "parity", "place")).alias("x")).select("word", "x.*")
    nearest = pairs.groupBy("later").agg(F.min("earlier").alias("earlier")).unionByName(_candidates(many, leaders, similarity)).distinct()
    settled = stored(_verified(nearest, lines, similarity), "repeated_lines")

    done = settled.select(F.col("at").alias("later"))
    open_words = without(many, settled.select("at"), "at")
    rest = pairs.join(done, "later", "left_anti").unionByName(_likely(_candidates(open_words, many, similarity), lines, similarity)).distinct()
    others = _verified(rest, lines, similarity)
    return copies.unionByName(settled).unionByName(others).select("at.doc_id", "at.line_no", "mark")


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """`docs` with the text cleared of lines that nearly repeat an earlier one, and `n_removed`.

    All rows and other columns stay; a text may end up empty. Null texts stay null. A row
    without doc_id keeps its text.
    """
    repeated = repeated_lines(docs, similarity).groupBy("doc_id").agg(F.collect_set("mark").alias("_marks")).checkpoint()
    marked = Maybe(repeated, "doc_id").holds(docs, "doc_id")
    # Only documents that may have lost a line are shuffled.
    untouched = marked.where(~F.coalesce("held", F.lit(False))).drop("held").withColumn("n_removed", F.lit(0))
    touched = marked.where("held").drop("held").join(repeated, "doc_id", "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line, i: ~F.array_contains(F.col("_marks"), _line_mark(i, line)))
    touched = touched.withColumn("_kept", F.when(F.col("_marks").isNull(), lines).otherwise(kept))
    touched = touched.withColumn("n_removed", F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)))
    return untouched.unionByName(touched.withColumn("text", F.array_join("_kept", "\n")).select(*untouched.columns))
