"""Turn text into typed values without changing them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, TimestampNTZType

_TIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6}0*)?)?)?$"


def parsed(text: Column, dtype: DataType) -> Column:
    """The text as a value of `dtype`, or NULL if it has no such value.

    A number with more decimals than the type keeps, or a time with a zone or with more than
    microseconds, has none: it could only be loaded rounded or shifted.
    """
    if isinstance(dtype, StringType):
        return text
    value = text.try_cast(dtype)
    if isinstance(dtype, DecimalType):
        exact = text.try_cast(DecimalType(38, 38 - dtype.precision + dtype.scale))
        return F.when(value == exact, value)
    if isinstance(dtype, TimestampNTZType):
        return F.when(F.trim(text).rlike(_TIME), value)
    return value
