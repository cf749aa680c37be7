"""Hot key detection and salted joins for skewed data.

A guest account or a house offer can account for a third of a table. Partial aggregation handles
that skew for aggregations, but joins and windows would send all those rows to one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.session import get_parallelism
from clickloom.sources.literals import create_small_df
from clickloom.sources.workspace import materialize

SLICE_ROWS_SETTING = "spark.clickloom.minSliceRows"
DEFAULT_SLICE_ROWS = 50_000
SAMPLES_PER_SLICE = 20
SLICES_PER_PARTITION = 4
MAX_SLICES = 32_768
SAMPLE_SEED = 7

HOT_INDEX = "_hot_index"
HOT_SLICES = "_hot_slices"
SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values and the number of slices (salt buckets) for each.

    There are at most ``MAX_SLICES`` hot keys regardless of data size, so they and any table with
    one row per slice can be broadcast. They only affect load balancing, never results.
    """

    keys: Sequence[str]
    key_types: Sequence[str]
    slices: dict[tuple, int]
    slice_rows: float

    def __bool__(self) -> bool:
        return bool(self.slices)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add each row's hot key index and slice count; both are null for non-hot keys."""
        if not self.keys:
            return df.withColumns(
                {HOT_INDEX: F.lit(0), HOT_SLICES: F.lit(self.slices[()])}
            )
        aliases = [f"_hot_key{i}" for i in range(len(self.keys))]
        key_fields = ", ".join(map(" ".join, zip(aliases, self.key_types)))
        hot_keys_df = create_small_df(
            df.sparkSession,
            [
                (*key, index, count)
                for index, (key, count) in enumerate(self.slices.items())
            ],
            f"{key_fields}, {HOT_INDEX} int, {HOT_SLICES} int",
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias))
            for key, alias in zip(self.keys, aliases)
        ]
        return df.join(F.broadcast(hot_keys_df), join_condition, "left").drop(*aliases)

    def spread(
        self, fact_df: DataFrame, salt_cols: Sequence[str | Column]
    ) -> DataFrame:
        """Add ``SALT``, assigning each row to one of its key's slices by hashing ``salt_cols``."""
        salt = F.pmod(F.hash(*salt_cols), F.coalesce(HOT_SLICES, F.lit(1)))
        return self.mark(fact_df).withColumn(SALT, salt).drop(HOT_INDEX, HOT_SLICES)

    def copied(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per slice of its key, with the slice index as ``SALT``."""
        salts = F.explode(F.sequence(F.lit(0), F.coalesce(HOT_SLICES, F.lit(1)) - 1))
        return self.mark(lookup_df).withColumn(SALT, salts).drop(HOT_INDEX, HOT_SLICES)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate which keys need more than one slice from a small sample of the key columns.

    Slices grow with the data so that there are a few per shuffle partition, and hold at least
    ``spark.clickloom.minSliceRows`` rows. Without keys, the whole table is one group.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    slice_budget = min(MAX_SLICES, SLICES_PER_PARTITION * get_parallelism(spark))
    if not keys:
        row_count = df.count()
        num_slices = min(round(row_count / min_rows), slice_budget)
        return HotKeys(
            [],
            [],
            {(): num_slices} if num_slices > 1 else {},
            row_count / max(num_slices, 1),
        )

    sample_fraction = min(1.0, SAMPLES_PER_SLICE / min_rows)
    keys_df = df.select(*keys)
    top_keys = (
        keys_df.sample(sample_fraction, SAMPLE_SEED)
        .groupBy(*keys)
        .agg(F.expr(f"count(*) / {sample_fraction}d AS _rows"))
        .filter(f"_rows > {1.5 * min_rows}")
        .orderBy(F.desc("_rows"))
        .limit(slice_budget)
        .collect()
    )
    rows_per_key = {tuple(row[:-1]): row[-1] for row in top_keys}
    slice_rows = max(min_rows, sum(rows_per_key.values()) / slice_budget)
    slices_per_key = {
        key: round(row_count / slice_rows) for key, row_count in rows_per_key.items()
    }
    slices = {
        key: num_slices for key, num_slices in slices_per_key.items() if num_slices > 1
    }
    return HotKeys(
        keys, [data_type for _, data_type in keys_df.dtypes], slices, slice_rows
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size for a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def sized(df: DataFrame) -> DataFrame:
    """Materialize an aggregate for accurate size statistics, unless it is already broadcastable.

    The planner's size estimate for an aggregate grows with its input, even with few groups.
    """
    return df if fits_broadcast(df) else materialize(df)


def lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str | Column],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join ``fact_df`` to a lookup table that has one or a few rows per key.

    A lookup table within the broadcast threshold is broadcast. Otherwise a shuffle join is used
    with the hot keys salted. AQE skew join handling is no substitute: it skips a join when one
    side comes directly from an aggregation on the join key, as feature tables do.

    ``salt_cols`` are columns that vary among fact rows with the same key. ``sample_from`` is an
    optional DataFrame with the same keys as ``fact_df`` that is cheaper to scan.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), list(join_keys), how)
    hot_keys = find_hot_keys(fact_df if sample_from is None else sample_from, join_keys)
    return salted_join(fact_df, lookup_df, hot_keys, salt_cols, how)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    salt_cols: Sequence[str | Column],
    how: str = "left",
) -> DataFrame:
    """Join after salting each hot key's fact rows and replicating its lookup rows per salt.

    The salt is a hash rather than a random number, so partitioning is stable across task retries.
    """
    if not hot_keys:
        return fact_df.join(lookup_df, list(hot_keys.keys), how)
    joined_df = hot_keys.spread(fact_df, salt_cols).join(
        hot_keys.copied(lookup_df), [*hot_keys.keys, SALT], how
    )
    return joined_df.drop(SALT)
