"""Small helpers for functions that Spark calls with Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import DataType, StructField, StructType

#: Bytes of text that one step of vectorised work takes at a time.
SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes; a row
    with a longer text forms a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null reads as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def each_row(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one at a time, for rows that are too large to unpack all at once."""
    for k in range(batch.num_rows):
        yield batch.slice(k, 1).to_pylist()[0]


def with_fields(schema: StructType, **kinds: DataType) -> StructType:
    """A copy of a schema with more fields at its end."""
    return StructType([*schema.fields, *(StructField(name, kind) for name, kind in kinds.items())])
