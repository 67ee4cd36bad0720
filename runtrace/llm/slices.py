"""Reading Arrow batches a few values at a time, so that Python holds few objects."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def slices(values: pa.Array, rows: int = 256) -> Iterator[list]:
    """The values as Python lists of up to `rows`."""
    for at in range(0, len(values), rows):
        yield values[at:at + rows].to_pylist()
