"""Tests that operators with shuffles return the same rows after a node failure."""

import pytest

from clickloom.llm import queries
from tests.faults import assert_fault_tolerant


@pytest.mark.parametrize(
    "query",
    [
        queries.shard_assignments,
        queries.benchmark_overlaps,
        queries.repeated_passages,
        queries.packed_pieces,
        queries.quality_verdicts,
        queries.toxicity_verdicts,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, query):
    assert_fault_tolerant(spark, lambda: query(spark, small_dir))
