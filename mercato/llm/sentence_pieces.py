"""Encode and decode texts with a SentencePiece model, each distinct word once.

SentencePiece marks every blank, and puts one mark before the text. Where no piece of the
vocabulary has a mark after another character, no piece can reach from one marked word into the
next, and a word has the same ids wherever it stands. So a task makes a table of the
distinct marked words in a few megabytes of text, has each of them segmented once, and puts
the ids of whole texts together from the table by the words' positions. Texts are never shuffled.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from mercato.llm.arrow_columns import replace_column

MARK = "▁"
#: Distinct words segmented as one text.
GROUP = 64
#: Ids decoded at a time, unless one text has more; bounds a task's memory.
DECODED_IDS = 1 << 19


class PieceModel:
    """A model file's content; sent to the tasks, each of which opens it once."""

    def __init__(self, content: bytes):
        self.content = content
        pieces = _opened(content)
        if any(MARK in pieces.id_to_piece(i).lstrip(MARK) for i in range(pieces.vocab_size())):
            raise ValueError("the vocabulary has pieces that reach over white space")
        if pieces.normalize("ﬁ Ａ  b ") != f"{MARK}ﬁ{MARK}Ａ{MARK}{MARK}b{MARK}" or pieces.piece_to_id(MARK) == pieces.unk_id():
            raise ValueError("the model changes texts before it segments them")


def read_model(path: str) -> PieceModel:
    """A model file, read by the driver."""
    with open(path, "rb") as file:
        return PieceModel(file.read())


@functools.lru_cache(maxsize=1)
def _opened(content: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=content)


@functools.lru_cache(maxsize=1)
def _marked(content: bytes) -> np.ndarray:
    """Of each id, whether its piece begins with a mark."""
    pieces = _opened(content)
    return np.array([pieces.id_to_piece(i).startswith(MARK) for i in range(pieces.vocab_size())])


def _bounds(lengths: np.ndarray) -> np.ndarray:
    """Where each of several lists of these lengths begins, and the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def word_table(content: bytes, words: list[str]) -> pa.ListArray:
    """The ids of each of the words, which lack the mark before them.

    Words are segmented in groups, as a text: each begins at the only id with a mark. Words that
    begin with further blanks are segmented alone.
    """
    pieces = _opened(content)
    alone = np.array([w[:1] in ("", " ") for w in words], bool)
    plain = [w for w, a in zip(words, alone, strict=True) if not a]
    groups = pieces.encode([" ".join(plain[i : i + GROUP]) for i in range(0, len(plain), GROUP)], num_threads=1)
    grouped = np.fromiter(itertools.chain.from_iterable(groups), np.int32)
    starts = np.append(np.flatnonzero(_marked(content)[grouped]), len(grouped))
    # The model puts a mark before whatever it is given but the empty text.
    others = [pieces.encode(w) if w else [pieces.piece_to_id(MARK)] for w, a in zip(words, alone, strict=True) if a]
    lengths = np.empty(len(words), np.int64)
    lengths[~alone], lengths[alone] = np.diff(starts), [len(x) for x in others]
    order = np.argsort(alone, kind="stable")
    table = pa.ListArray.from_arrays(
        _bounds(lengths[order]).astype(np.int32), np.concatenate([grouped, np.fromiter(itertools.chain.from_iterable(others), np.int32)]))
    return table.take(pa.array(np.argsort(order)))


def encode_texts(content: bytes, texts: pa.Array, end: int | None) -> pa.ListArray:
    """The ids of each text, then `end`; a null text counts as empty."""
    full = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False)
    blanks = pc.replace_substring(texts.filter(full).cast(pa.large_string()), MARK, " ")
    # Words part at the first blank after another character; there a mark, which no text has by now, takes its place.
    split = pc.split_pattern(pc.replace_substring_regex(blanks, "([^ ]) ", f"\\1{MARK}"), MARK)
    words = split.flatten().dictionary_encode()
    found = word_table(content, words.dictionary.to_numpy(zero_copy_only=False).tolist()).take(words.indices)
    ends = _bounds(pc.list_value_length(found).to_numpy())
    sizes = np.zeros(len(texts), np.int64)
    sizes[full.to_numpy(zero_copy_only=False)] = np.diff(ends[_bounds(pc.list_value_length(split).to_numpy())])
    values, bounds = found.flatten().to_numpy(), _bounds(sizes)
    if end is not None:
        values, bounds = np.insert(values, bounds[1:], end), bounds + np.arange(len(bounds))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def encode(docs: DataFrame, model: PieceModel, text: str = "text", ids: str = "ids", end: bool = True) -> DataFrame:
    """`docs` with its text column replaced by the ids of the whole text, an array of ints.

    With `end` the model's end id follows. A null text counts as empty. The ids equal those of
    the library's own `encode` of the whole text without sampling. All other columns stay as they are.
    """
    content = model.content
    last = _opened(content).eos_id() if end else None
    return replace_column(docs, text, ids, "array<int>", lambda texts: encode_texts(content, texts, last))


def decode(docs: DataFrame, model: PieceModel, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """`docs` with its column of id arrays replaced by the text that they stand for.

    Control ids stand for nothing; null arrays give an empty text. All other columns stay as they are.
    """
    content = model.content

    def run(lists: pa.Array) -> pa.Array:
        pieces, out = _opened(content), []
        sizes = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(sizes // DECODED_IDS)) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(lists)]):
            out += pieces.decode([x or [] for x in lists.slice(start, stop - start).to_pylist()]) if stop > start else []
        return pa.array(out, pa.string())

    return replace_column(docs, ids, text, "string", run)
