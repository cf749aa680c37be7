"""Load and validate the seven input tables in a data directory."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickloom.session import run_concurrently
from clickloom.sources import files
from clickloom.sources.csv_files import read_optional_csv, store_csv
from clickloom.sources.forms import (
    LAYOUT_SETTING,
    conform_to_schema,
    read_normalized_parquet,
)
from clickloom.sources.workspace import make_scratch_folder

TRAIN = "train_data"
TEST = "test_data"
EVENTS = "add_event"
TRANSACTIONS = "add_trans"
CATALOG = "offer_metadata"
TEMPLATE = "submission_template"
DICTIONARY = "data_dictionary"

PARQUET_TABLES = (TRAIN, TEST, EVENTS, TRANSACTIONS, CATALOG)
CSV_TABLES = (TEMPLATE, DICTIONARY)
ALL_TABLES = PARQUET_TABLES + CSV_TABLES

# Extra columns are allowed in every table; in candidate tables they become features.
REQUIRED_COLUMNS = {
    TRAIN: ("id1", "id2", "id3", "id4"),
    TEST: ("id1", "id2", "id3", "id4"),
    EVENTS: ("id2", "id3", "id4", "id7"),
    TRANSACTIONS: ("id2", "f367", "f368", "f370", "id8"),
    CATALOG: ("id3", "f376", "id10"),
    TEMPLATE: ("id1",),
    DICTIONARY: (),
}

CANDIDATE_SCHEMA = "id1 string, id2 bigint, id3 string, id4 string"
EVENT_SCHEMA = (
    "id2 bigint, id3 string, id4 string, id6 string, id7 string, logged_ms bigint"
)
TRANSACTION_SCHEMA = (
    "id2 bigint, f367 double, f368 string, f370 string, id8 string, posted_s bigint"
)
CATALOG_SCHEMA = "id3 string, f376 double, id10 string, terms string, starts_s double, edited_us bigint"
EMPTY_CSV_SCHEMAS = {
    TEMPLATE: "id1 string",
    DICTIONARY: "column_name string, description string, declared_type string",
}


class InputError(ValueError):
    """Raised when the inputs are invalid. The message lists every validation error."""


class Inputs:
    """Access raw tables by name, each stored as ``<name>.parquet``.

    The template and the dictionary usually come as ``<name>.csv``, which is preferred if present.
    ``path_overrides`` maps table names to custom paths. ``time_layout`` is the format of non-ISO
    timestamp strings; it defaults to the session's ``spark.clickloom.timeLayout``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        path_overrides: Mapping[str, str] | None = None,
        time_layout: str | None = None,
    ):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        self.locations = dict(path_overrides or {})
        self.time_layout = time_layout or spark.conf.get(LAYOUT_SETTING, None)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        self.require([name])
        return self._opened[name]

    def path(self, name: str) -> str:
        """Return a table's path, whether or not it exists."""
        if name in self.locations:
            return self.locations[name]
        csv_path = f"{self.folder}/{name}.csv"
        if name in CSV_TABLES and files.exists(self.spark, csv_path):
            return csv_path
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether a table exists."""
        return name in self._opened or files.exists(self.spark, self.path(name))

    def require(self, names: Iterable[str]) -> "Inputs":
        """Validate tables, raising one error listing all missing tables and required columns."""
        checks = [partial(self._problems, name) for name in names]
        errors = [
            error for result in run_concurrently(self.spark, checks) for error in result
        ]
        if errors:
            raise InputError(f"unusable inputs in {self.folder}: " + "; ".join(errors))
        return self

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Validate the given tables and return them keyed by name."""
        names = list(names)
        self.require(names)
        return {name: self._opened[name] for name in names}

    def declared(self, name: str, schema: str) -> DataFrame:
        """Return a table cast to ``schema``, filling missing optional columns with null."""
        return conform_to_schema(self[name], schema)

    def optional(self, name: str) -> DataFrame:
        """Return a CSV input as stored, or an empty DataFrame if it is missing."""
        return self[name] if self.has(name) else self._read_csv(name)

    def as_csv(self, name: str) -> DataFrame:
        """Return a CSV input as parsed by the CSV reader, or an empty DataFrame if it is missing.

        A Parquet copy is round-tripped through CSV so that both formats behave the same: all
        columns are strings, and empty strings are null.
        """
        df = self.optional(name)
        if self.has(name) and not self.path(name).endswith(".csv"):
            path = f"{make_scratch_folder(self.spark, 'export')}/{name}.csv"
            return store_csv(df, path, free_text=name == DICTIONARY)
        return df

    def _problems(self, name: str) -> list[str]:
        if not self.has(name):
            return [f"table {name} is absent"]
        columns = self._open(name).columns
        missing_columns = [
            column for column in REQUIRED_COLUMNS[name] if column not in columns
        ]
        return [f"{name} lacks column {column}" for column in missing_columns]

    def _read_csv(self, name: str) -> DataFrame:
        schema = EMPTY_CSV_SCHEMAS[name]
        return read_optional_csv(
            self.spark, self.path(name), schema, free_text=name == DICTIONARY
        )

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            path = self.path(name)
            if path.endswith(".csv"):
                self._opened[name] = self._read_csv(name)
            else:
                self._opened[name] = read_normalized_parquet(
                    self.spark, path, layout=self.time_layout
                )
        return self._opened[name]


def read_dictionary_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the data dictionary as CSV and read it back."""
    output_dir = output_dir or make_scratch_folder(spark, "dictionary")
    dictionary = Inputs(spark, data_dir)[DICTIONARY]
    return store_csv(dictionary, f"{output_dir}/{DICTIONARY}.csv", free_text=True)
