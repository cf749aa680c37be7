"""Tests for aggregating corpus-wide counts into a fixed-size array."""

import numpy as np
import pytest

from clickloom.llm.tallies import aggregate_counts


@pytest.mark.parametrize(("size", "partitions"), [(7, 500), (1000, 8), (1000, 500)])
def test_counts_are_exact_for_any_number_of_blocks(spark, size, partitions):
    def update_counters(counters, batch):
        np.add.at(counters, batch["id"].to_numpy() ** 2 % size, 1)

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    expected = np.bincount(np.arange(5000) ** 2 % size, minlength=size)
    assert (
        aggregate_counts(session.range(0, 5000, 1, 3), size, update_counters)
        == expected
    ).all()
