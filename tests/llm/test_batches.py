"""Cutting sorted batches into whole groups."""

import pyarrow as pa
import pytest

from chatterlens.llm.batches import whole_groups


@pytest.mark.parametrize("size", [1, 2, 5, 9])
def test_groups_are_parted_within_a_batch_too(size):
    keys = [None, None, 1, 1, 1, 2, 3, 3, 4]
    whole = pa.record_batch([pa.array(keys, pa.int64())], names=["key"])
    batches = [whole.slice(at, size) for at in range(0, len(keys), size)]
    found = [table.column("key").to_pylist() for table in whole_groups(batches, "key", 1)]
    assert found == [[None, None], [1, 1, 1], [2], [3, 3], [4]]
    assert [len(table) for table in whole_groups(batches, "key", 1 << 20)] == [len(keys)]
