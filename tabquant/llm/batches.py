"""Running a function over texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A function from texts and the other columns' values to the values of new columns.
TextFunction = Callable[[list[str], dict[str, list]], dict[str, object]]


def slices(batches: Iterable[pa.RecordBatch], text: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts of about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def map_texts(df: DataFrame, make: Callable[[], TextFunction], schema: str | StructType,
              text: str = "text", size: int = 1 << 20) -> DataFrame:
    """Rows made from the texts of ``df`` by a function that ``make`` builds once per task.

    Null texts arrive as empty ones. The function returns one sequence per column
    of ``schema``; it may return more or fewer rows than it got.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for part in slices(batches, text, size):
            columns = part.to_pydict()
            made = function([t or "" for t in columns[text]], columns)
            yield pa.RecordBatch.from_pydict({n: made[n] for n in arrow.names}, schema=arrow)

    return df.mapInArrow(run, schema)
