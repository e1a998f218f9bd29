"""Apply a batch function to some columns of a DataFrame and append its results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def unused(frame: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def append_results(
    frame: DataFrame,
    make: Callable[[], Callable[..., list[Iterable]]],
    result: str,
    reads: list[str],
    keeps: list[str] | None = None,
    rows: int | None = None,
) -> DataFrame:
    """The columns ``keeps`` of ``frame`` (all by default) and those of ``result``.

    ``make()`` runs once a task and returns a function from lists of the values
    in ``reads`` to one list for each result column. An input column with the
    name of a result column is replaced. ``rows`` limits how many rows are
    computed at a time, for results that take much more memory than the input.
    """
    added = StructType.fromDDL(result)
    names = {f.name.lower() for f in added}
    keeps = [c for c in (frame.columns if keeps is None else keeps) if c.lower() not in names]
    schema = StructType([frame.schema[c] for c in keeps] + added.fields)
    kinds = [to_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow keeps what earlier tasks of this process have freed.
        pa.default_memory_pool().release_unused()
        compute = make()
        for batch in batches if rows is None else (b.slice(at, rows) for b in batches for at in range(0, len(b), rows)):
            found = compute(*(batch.column(c).to_pylist() for c in reads))
            columns = [batch.column(c) for c in keeps]
            columns += [pa.array(v, kind) for v, kind in zip(found, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return frame.select(*dict.fromkeys([*keeps, *reads])).mapInArrow(run, schema)
