"""Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A text column as UTF-8 bytes; null counts as empty."""
    values = batch.column(column)
    if not pa.types.is_binary(values.type):
        values = values.cast(pa.binary())
    return pc.fill_null(values, b"").to_pylist()


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, max_bytes: int = 32 << 20) -> Iterator[pa.Table]:
    """Cut a stream of batches sorted by ``key`` into tables that hold every row of each of their keys.

    A table closes at the first change of key after ``max_bytes``, so many
    small groups share one table and only a single group can exceed the size.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, start = batch.column(key), 0
        changes = pc.run_end_encode(keys).run_ends.to_pylist()[:-1]
        if held and not keys[0].equals(held[-1].column(key)[-1]):
            changes.insert(0, 0)
        for change in changes:
            part = batch.slice(start, change - start)
            if size + part.nbytes >= max_bytes:
                yield pa.Table.from_batches([*held, part])
                held, size, start = [], 0, change
        held.append(batch.slice(start))
        size += held[-1].nbytes
    if held:
        yield pa.Table.from_batches(held)
