"""Arrow helpers shared by the text operators that run Python in their tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text a task works on at a time. A longer text is a slice of its own.
SLICE_BYTES = 4 << 20


def text_bytes(texts: pa.Array) -> np.ndarray:
    """UTF-8 length of each text; a NULL has none."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def slices_by_bytes(batch: pa.RecordBatch, text: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text, so
    that a batch of long texts needs no more memory than one of short texts."""
    if batch.num_rows == 0:
        return
    part = (np.cumsum(text_bytes(batch.column(text))) - 1) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def with_columns_from_text(
    table: DataFrame, text_col: str, added: T.StructType,
    compute: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """``table`` with columns computed from its whole texts, a slice of texts at a time.

    ``compute`` gets the texts of a slice, without NULLs, and returns one
    array for each field of ``added``. Existing columns of the same names are
    replaced; all others pass through.
    """
    replaced = {f.name.lower() for f in added.fields}
    kept = [f for f in table.schema.fields if f.name.lower() not in replaced]
    columns, names = [F.col(f"`{f.name}`") for f in kept], [f.name for f in kept]
    if T.StructField(text_col, T.StringType()) in [T.StructField(f.name, f.dataType) for f in kept]:
        at = names.index(text_col)  # passes through anyway, so a second copy would only take memory
    else:
        at, source = len(kept), "__text"
        while source in table.columns:
            source += "_"
        columns.append(F.col(f"`{text_col}`").cast("string").alias(source))
    rows = table.select(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices_by_bytes(whole, at):
                passed = batch.columns[:len(names)]
                yield pa.RecordBatch.from_arrays([*passed, *compute(pc.fill_null(batch.column(at), ""))], [*names, *added.fieldNames()])

    return rows.mapInArrow(run, T.StructType([*kept, *added.fields]))
