"""Event and transaction history, stored so a batch reads row-level data only for its own dates.

Each history has two tables: row-level facts partitioned by day, and daily totals per key. For a
candidate's features, the totals of an earlier day are equivalent to that day's individual facts.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.features.point_in_time import click_facts, spending_facts
from clickloom.incremental.store import WriteBatch, Store, Table
from clickloom.sources import files
from clickloom.sources.forms import read_normalized_parquet
from clickloom.sources.inputs import EVENTS, TRANSACTIONS, InputError, Inputs
from clickloom.sources.literals import create_small_df
from clickloom.sources.workspace import materialize


@dataclass(frozen=True)
class HistorySpec:
    """Fact table definition for one raw source: ``keys``, a ``time`` and additive measures."""

    source: str
    facts_of: Callable[[DataFrame], DataFrame]
    schema: str
    keys: Sequence[str]

    @property
    def facts(self) -> Table:
        """The row-level fact table, partitioned by day."""
        return Table(f"{self.source}_facts", self.schema, day_of="time")

    @property
    def day_totals(self) -> Table:
        """The table of daily totals per key, each with the timestamp of its latest fact."""
        return Table(f"{self.source}_day_totals", self.schema, bucket_of=self.keys[0])

    def catch_up(self, store: Store, inputs: Inputs) -> None:
        """Ingest new source files. Each file is read once, so the source must be append-only."""
        files_table = Table(f"{self.source}_files", files.FILE_SCHEMA, bucket_of="name")
        ingested_files = {
            row.name: tuple(row) for row in store.read(files_table).collect()
        }
        source_files = list(
            files.iter_data_files(store.spark, inputs.path(self.source))
        )
        if modified_paths := [
            file.name
            for file in source_files
            if ingested_files.get(file.name, file) != file
        ]:
            raise InputError(
                f"{modified_paths[0]} has changed since {store.folder} took it in"
            )
        new_files = [file for file in source_files if file.name not in ingested_files]
        if not new_files:
            return
        if ingested_files and len(new_files) == len(source_files):
            raise InputError(
                f"{self.source} has been replaced since {store.folder} took it in"
            )

        def append_batch(change: WriteBatch, batch_df: DataFrame) -> None:
            facts_df = materialize(
                self.facts_of(batch_df).dropna(subset=[*self.keys, "time"])
            )
            measure_cols = [
                name for name in facts_df.columns if name not in (*self.keys, "time")
            ]
            sum_exprs = [F.sum(name).alias(name) for name in measure_cols]
            grouped_by_day = facts_df.groupBy(*self.keys, F.expr("date(time) AS day"))
            change.put(self.facts, facts_df)
            change.put(
                self.day_totals,
                grouped_by_day.agg(F.max("time").alias("time"), *sum_exprs),
            )
            change.put(
                files_table, create_small_df(store.spark, new_files, files_table.schema)
            )

        batch_df = read_normalized_parquet(
            store.spark, *[file.name for file in new_files], layout=inputs.time_layout
        )
        store.apply(store.manifest["last_number"] + 1, batch_df, append_batch)

    def read_for(self, store: Store, days: Collection[str]) -> DataFrame:
        """Read row-level facts for the candidates' ``days`` and daily totals for all other days."""
        is_other_day = ~F.expr("string(date(time))").isin(list(days))
        return store.read(self.facts, days).union(
            store.read(self.day_totals, where=is_other_day)
        )


CLICK_HISTORY = HistorySpec(
    EVENTS,
    click_facts,
    "key bigint, side int, time timestamp_ntz, impressions bigint, clicks bigint",
    ("key", "side"),
)
SPENDING_HISTORY = HistorySpec(
    TRANSACTIONS,
    spending_facts,
    "id2 bigint, time timestamp_ntz, purchases bigint, amount double, amounts bigint",
    ("id2",),
)
