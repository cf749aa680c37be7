"""Tests for Hilbert curve sharding."""

import random
import zlib
from collections import defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.llm.queries import shard_assignments
from clickloom.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from clickloom.sources.literals import create_small_df
from tests.comparison import as_rows, assert_same_rows, assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    with_conflicting_columns,
    documents,
)


def assert_balanced_contiguous_shards(rows: list, num_shards: int) -> None:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(rows))


def skilling_index(cell: list[int], bits: int) -> int:
    point, index = list(cell), 0
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in range(len(point)):
            bit = point[axis] >> level & 1
            swap_mask = 0 if bit else (point[0] ^ point[axis]) & low_mask
            point[0] ^= low_mask if bit else swap_mask
            point[axis] ^= swap_mask
            index = index * 2 + (bit ^ index % 2)
    return index


@pytest.mark.parametrize(("axes", "bits"), [(1, 62), (3, 8), (5, 12), (62, 1)])
def test_hilbert_index_matches_skilling_algorithm_and_propagates_nulls(
    spark, axes, bits
):
    rng = random.Random(0)
    cells = [[rng.getrandbits(bits) for _ in range(axes)] for _ in range(50)]
    rows = [(cell, skilling_index(cell, bits)) for cell in cells]
    rows.append(([*cells[0][1:], None], None))
    grid_df = create_small_df(spark, rows, "cell array<bigint>, expected bigint")
    index = hilbert_index([F.col("cell")[axis] for axis in range(axes)], bits)
    assert not grid_df.filter(~index.eqNullSafe(F.col("expected"))).collect()


def test_ranking_does_not_recompute_hilbert_index(strained, capsys):
    docs = documents(strained, [(n, "x" * n) for n in range(100)])
    assign_hilbert_shards(docs, 3).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "lambdafunction" not in plan


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    columns = list("xyz"[:axes])
    grid_df = create_small_df(
        spark, product(range(2**bits), repeat=axes), " int, ".join(columns) + " int"
    )
    points = sorted(
        as_rows(
            grid_df.select(hilbert_index(list(map(F.col, columns)), bits), *columns)
        )
    )
    assert [point[0] for point in points] == list(range(2 ** (bits * axes)))
    assert {
        sum(abs(p - q) for p, q in zip(a[1:], b[1:])) for a, b in pairwise(points)
    } == {1}


def test_file_layout_enables_data_skipping_on_either_dimension(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "id div 64 AS y"
    )
    write_shards(
        assign_hilbert_shards(grid_df, 4, ["x", "y"]),
        str(tmp_path / "out"),
        rows_per_file=256,
    )
    tables = [pq.read_table(path) for path in tmp_path.glob("out/shard=*/*.parquet")]
    assert sorted(
        doc_id for table in tables for doc_id in table["doc_id"].to_pylist()
    ) == list(range(4096))
    distinct_counts = [
        (len(table["x"].unique()), len(table["y"].unique())) for table in tables
    ]
    assert distinct_counts == [(16, 16)] * 16


def test_splitting_hot_cell_preserves_result(spark, strained):
    def build_sharded_df(session):
        rows = [
            (n if n % 40 else None, "same" if n % 2 else "x" * n) for n in range(300)
        ]
        return assign_hilbert_shards(
            documents(session, rows), 7, tie_breakers=["doc_id", "text"]
        )

    split_df = build_sharded_df(strained)
    assert_balanced_contiguous_shards(split_df.collect(), 7)
    assert_same_table(split_df, build_sharded_df(spark))


def test_assigns_shards_to_edge_case_and_duplicate_rows(spark, stored):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    assignments_df = shard_assignments(
        spark, stored(with_conflicting_columns(documents(spark, rows)))
    )
    assert_balanced_contiguous_shards(assignments_df.collect(), 24)
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        assignments_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        [
            (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
            for doc_id, text in encoded_rows
        ],
    )


def test_preserves_extra_columns_and_handles_empty_input(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    write_shards(assign_hilbert_shards(docs, 3), str(tmp_path / "out"))
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_preserves_extra_columns(output_df, ["curve_index", "shard", "slot"])
    assert not assign_hilbert_shards(docs.limit(0), 3).collect()
