"""Test partition sizing for MLlib model training."""

import pytest

from modelwatch.operators.training import _partitions_for


@pytest.mark.parametrize("count", [1, 350_000, 3_500_000, 21_000_000, 10**10])
def test_partition_size_is_bounded_for_any_row_count(count):
    assert count / _partitions_for(count) <= 125_000
