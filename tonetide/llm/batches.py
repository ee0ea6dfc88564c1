"""Running a Python function over the texts of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts are handed over in slices of about this many bytes (one text at
# least), so memory follows the longest text, not the batch size.
SLICE_BYTES = 1 << 20


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``limit`` bytes each."""
    start, held = 0, 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        if held and held + (n or 0) > limit:
            yield start, i
            start, held = i, 0
        held += n or 0
    if start < len(texts):
        yield start, len(texts)


_forget: list[Callable[[], None]] = []
_current: list[str] = [""]


def forget_after_job(forget: Callable[[], None]) -> None:
    """Have ``forget`` called when a Python worker turns to another function."""
    _forget.append(forget)


def turn_to(job: str) -> None:
    """Spark keeps Python workers for later tasks.  What one remembers for the
    tasks of a function is given back once it works for another."""
    if job != _current[0]:
        for forget in _forget:
            forget()
        pa.default_memory_pool().release_unused()
        _current[0] = job


def map_texts(
    df: DataFrame, fn: Callable[[pa.RecordBatch], dict[str, list]], schema: StructType | str
) -> DataFrame:
    """``fn`` gets slices of ``df``, whose last column is the text, and
    returns the columns of ``schema`` by name."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow = to_arrow_schema(schema)
    job = f"{fn.__module__}.{fn.__qualname__}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn_to(job)
        for batch in batches:
            for a, b in slices(batch.column(batch.num_columns - 1)):
                cols = fn(batch.slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [
                        c if isinstance(c := cols[f.name], pa.Array) else pa.array(c, f.type)
                        for f in arrow
                    ],
                    schema=arrow,
                )

    return df.mapInArrow(run, schema)
