"""Run a function over whole texts in Arrow batches and append its columns.

A word is a run of bytes other than space and the control characters 9 to 13,
which is how ``bytes.split`` cuts; texts therefore travel as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BODY = "__body"
SLICE = 512


def body(text: str | Column) -> Column:
    """The whole text as UTF-8 bytes; a null text is empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def with_columns(
    docs: DataFrame, keep: Sequence[str], measure: Callable[[list[bytes]], list[pa.Array]], added: str, text: str = "text"
) -> DataFrame:
    """The columns ``keep`` of ``docs`` and those named in the schema ``added``.

    ``measure`` receives the texts of a few hundred rows and returns one array
    per added column. An added column replaces a kept one of the same name.
    """
    fields = StructType.fromDDL(added)
    source = docs.select(*[c for c in keep if c not in fields.names], body(text).alias(BODY))
    kept = source.columns[:-1]
    schema = StructType([*source.schema.fields[:-1], *fields.fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                made = measure(part.column(len(kept)).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=schema.names)

    return source.mapInArrow(run, schema)
