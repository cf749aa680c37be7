"""Tests for input validation, CSV I/O and scratch storage."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.features.enrichment import build_features
from clickloom.profiling.validation import validate_inputs
from clickloom.sources import files
from clickloom.sources.csv_files import read_csv, write_csv
from clickloom.sources.inputs import InputError
from clickloom.sources.literals import create_small_df
from clickloom.sources.workspace import (
    CHECKPOINT_SETTING,
    ScratchScope,
    materialize,
    get_checkpoint_folder,
)
from tests.comparison import as_rows, assert_same_rows, read_csv_rows
from tests.tables import EDGE_CASE_TEXTS, write_tables


def test_validation_reports_all_missing_tables_and_columns_in_one_error(
    spark, tmp_path
):
    write_tables(tmp_path)
    (tmp_path / "add_event.parquet").unlink()
    (tmp_path / "data_dictionary.parquet").unlink()
    catalog_path = tmp_path / "offer_metadata.parquet"
    pq.write_table(pq.read_table(catalog_path).drop(["f376"]), catalog_path)
    with pytest.raises(
        InputError, match="add_event.*offer_metadata.*f376.*data_dictionary"
    ):
        validate_inputs(spark, str(tmp_path))


def test_strict_mode_rejects_only_invalid_keys(spark, awkward_dir, small_dir):
    with pytest.raises(InputError, match="train_data fails bad_id3"):
        validate_inputs(spark, awkward_dir, strict=True)
    with pytest.raises(Exception, match="id3 is not an integer key"):
        build_features(spark, awkward_dir, strict=True).collect()
    assert build_features(spark, small_dir, strict=True).collect()


def test_write_csv_produces_standard_csv(spark, tmp_path):
    df = create_small_df(spark, enumerate(EDGE_CASE_TEXTS), "n bigint, text string")
    write_csv(df.limit(1), str(tmp_path / "out"))
    write_csv(df, str(tmp_path / "out"))
    actual = {int(row["n"]): row["text"] for row in read_csv_rows(tmp_path / "out")}
    assert actual == {index: text or "" for index, text in enumerate(EDGE_CASE_TEXTS)}


def test_csv_type_inference_can_be_disabled(spark, tmp_path):
    path = tmp_path / "windows.csv"
    path.write_bytes(b"key,share\r\n007,0.5\r\n")
    assert as_rows(read_csv(spark, str(path))) == [(7, 0.5)]
    assert as_rows(read_csv(spark, str(path), infer_types=False)) == [("007", "0.5")]


@pytest.mark.parametrize(
    ("text", "is_split"), [('say ""hi""', True), ("two\nlines", False)]
)
def test_large_csv_is_split_unless_fields_are_multiline(
    spark, tmp_path, text, is_split
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    path = tmp_path / "large.csv"
    path.write_text("n,text\n" + "".join(f'{n},"{text}"\n' for n in range(1000)))
    df = read_csv(session, str(path), "n int, text string")
    assert_same_rows(df, [(n, text.replace('""', '"')) for n in range(1000)])
    assert (df.select(F.spark_partition_id()).distinct().count() > 1) == is_split


def test_csv_parsing_is_independent_of_file_size(spark, tmp_path):
    lines = 'a\r\n \n5" disk\n"b,c"\n'
    long_value = "x" * 1000
    for copies in (1, 17_000):
        path = tmp_path / f"{copies}.csv"
        path.write_bytes(("id1\n" + f"{lines}{long_value}\n" * copies).encode())
        counts_df = read_csv(spark, str(path), infer_types=False).groupBy("id1").count()
        assert_same_rows(
            counts_df, [(key, copies) for key in ("a", '5" disk', "b,c", long_value)]
        )


def test_versioned_json_store_finds_latest_version_without_listing_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(files, "list_entries")
    for version in range(10):
        json_store = files.VersionedJsonStore(spark, str(tmp_path))
        assert (json_store.version, json_store.latest) == (version, version or None)
        json_store.publish(version + 1)


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a mock cluster session whose SparkContext has no checkpoint directory set."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_folder(
            mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(mock_cluster_session({}))


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with ScratchScope():
        scoped_files = materialize(spark.range(3)).inputFiles()
        assert all(files.exists(spark, path) for path in scoped_files)
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3
