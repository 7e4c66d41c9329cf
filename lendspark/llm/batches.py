"""Columns computed from whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lendspark.llm.words import slices


def add_text_columns(
    df: DataFrame,
    text: str,
    added: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Adds the columns of schema text ``added``, computed by ``compute`` from the column ``text``.

    ``compute`` gets the texts of a few megabytes of rows, or of one longer row,
    and returns one array per added column. Columns of the same names are
    replaced. ``keep`` names the other columns to return, all by default:
    leaving the text out saves sending it back.
    """
    fields = StructType.fromDDL(added)
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    source = df.select(*dict.fromkeys([*kept, text]))
    schema = StructType([source.schema[c] for c in kept] + fields.fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(text)):
                part = batch.slice(start, end - start)
                columns = [*(part.column(c) for c in kept), *compute(part.column(text))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)
