"""Compute one column of a DataFrame from another in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


#: Bytes of a text column worked on at a time, unless one row has more; bounds a task's memory.
PIECE = 1 << 22


def in_pieces(batch: pa.RecordBatch, column: int | str) -> Iterator[pa.RecordBatch]:
    """The batch's rows in pieces of about PIECE bytes of the column, which holds texts or lists of ints."""
    values = batch.column(column)
    sizes = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
    total = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(total // PIECE)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(batch)]):
        yield batch.slice(start, end - start)


def replace_column(docs: DataFrame, old: str, new: str, kind: str, compute: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """`docs` with column `old` replaced by `new` of type `kind`; the others pass through."""
    fields = docs.schema.fields
    at = docs.columns.index(old)

    def name(i: int, column: str) -> str:
        return new if i == at else column

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in in_pieces(batch, at):
                columns = [compute(c) if i == at else c for i, c in enumerate(rows.columns)]
                yield pa.RecordBatch.from_arrays(columns, names=[name(i, n) for i, n in enumerate(batch.schema.names)])

    schema = ", ".join(
        f"`{name(i, f.name).replace('`', '``')}` {kind if i == at else f.dataType.simpleString()}" for i, f in enumerate(fields)
    )
    return docs.mapInArrow(run, schema)
