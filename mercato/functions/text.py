"""Text normalisation helpers that Spark has no built-in for."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_SPACES = re.compile(r"\s+")


def fold_city(name: str | None) -> str | None:
    """Accents removed (Unicode decomposition, combining marks dropped), lower case,
    inner white space collapsed to one blank, ends trimmed."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SPACES.sub(" ", bare.lower()).strip()


def _folder():
    # Built inside a function so the UDF is shipped to Python workers by value and needs
    # only the standard library there, not this package.
    def fold(names):
        import re as _re
        import unicodedata as _ud

        spaces = _re.compile(r"\s+")

        def one(name):
            bare = "".join(ch for ch in _ud.normalize("NFD", name) if not _ud.combining(ch))
            return spaces.sub(" ", bare.lower()).strip()

        return names.map(one, na_action="ignore")

    return pandas_udf(fold, "string")


def city_key(c: Column) -> Column:
    """`fold_city` applied to a column, one Arrow batch at a time."""
    return _folder()(c)


def _bare_folder():
    def fold(texts):
        import sys as _sys
        import unicodedata as _ud

        marks = dict.fromkeys(i for i in range(_sys.maxunicode + 1) if _ud.category(chr(i)).startswith("M"))

        def one(text):
            return text.lower() if text.isascii() else _ud.normalize("NFD", text).translate(marks).lower()

        return (t.map(one, na_action="ignore") for t in texts)

    fold.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return pandas_udf(fold, "string")


def bare_letters(c: Column) -> Column:
    """Text in canonical decomposition without its combining marks, in lower case: accents and case make no difference."""
    return _bare_folder()(c)
