"""Read and normalize Parquet files exported by other systems.

Keys may be strings or integers. Times may be timestamps of any precision, ISO strings, or strings
in the format set by ``spark.clickloom.timeLayout``, such as ``dd/MM/yyyy HH:mm``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clickloom.functions.times import from_micros
from clickloom.functions.values import quoted, read_key, read_number, read_time
from clickloom.sources import files

LAYOUT_SETTING = "spark.clickloom.timeLayout"
TIME_COLUMNS = ("id4", "id7", "f370")

# Column metadata that persists in Parquet, so timestamps are not normalized twice.
ISO_TIME_METADATA = {"times": "iso"}
# An unparseable timestamp still shows that an event was logged, so it stays non-null.
# The prefix prevents it from being parsed as an ISO string later.
UNREADABLE_PREFIX = "unreadable: "


@dataclass(frozen=True)
class StoredForm:
    """The read schema of a Parquet dataset and the columns it reads as epoch nanoseconds."""

    schema: StructType
    nanosecond_columns: Sequence[str] = ()

    @classmethod
    def of(cls, spark: SparkSession, path: str, **options: object) -> "StoredForm":
        """Infer the read schema of a Parquet file or directory using the reader ``options``."""
        nanosecond_columns = _find_nanosecond_columns(spark, path)
        if nanosecond_columns:
            spark = spark.newSession()
            spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        return cls(
            spark.read.options(**options).parquet(path).schema, nanosecond_columns
        )

    def conform(self, df: DataFrame, layout: str | None = None) -> DataFrame:
        """Floor nanosecond timestamps to microseconds and normalize timestamp strings to ISO."""
        for name in self.nanosecond_columns:
            micros = F.expr(
                f"floor(cast({quoted(name)} AS decimal(19, 0)) / 1000)"
            ).cast("bigint")
            df = df.withColumn(name, from_micros(micros))
        layout = layout or df.sparkSession.conf.get(LAYOUT_SETTING, None)
        for field in self.schema if layout else ():
            is_time_string = (
                field.name in TIME_COLUMNS and field.dataType == StringType()
            )
            if is_time_string and field.metadata != ISO_TIME_METADATA:
                iso_time = read_time(field.name, layout).cast("string")
                normalized = F.coalesce(
                    iso_time, F.concat(F.lit(UNREADABLE_PREFIX), field.name)
                )
                df = df.withColumn(field.name, normalized).withMetadata(
                    field.name, ISO_TIME_METADATA
                )
        return df


def read_normalized_parquet(
    spark: SparkSession, *paths: str, layout: str | None = None
) -> DataFrame:
    """Read Parquet files or directories that share a schema and normalize their timestamps."""
    stored_form = StoredForm.of(spark, paths[0])
    return stored_form.conform(
        spark.read.schema(stored_form.schema).parquet(*paths), layout
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""

    def conform_column(field: StructField) -> Column:
        if field.name not in df.columns:
            return F.lit(None).cast(field.dataType).alias(field.name)
        column = F.col(quoted(field.name))
        source_type = df.schema[field.name].dataType
        if source_type == field.dataType:
            return column
        if source_type == StringType():
            column = (read_key if field.dataType == LongType() else read_number)(
                field.name
            )
        metadata = ISO_TIME_METADATA if field.name in TIME_COLUMNS else {}
        return column.try_cast(field.dataType).alias(field.name, metadata=metadata)

    return df.select(*map(conform_column, parse_schema(schema)))


def parse_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _find_nanosecond_columns(spark: SparkSession, path: str) -> list[str]:
    """Find nanosecond timestamp columns in the first file's Parquet footer.

    The footer is read directly because Spark's schema inference fails on these columns.
    """
    first_file = next(files.iter_data_files(spark, path), None)
    if first_file is None:
        return []
    hadoop = spark._jvm.org.apache.parquet.hadoop
    _, hadoop_path = files.resolve_hadoop_path(spark, first_file.name)
    input_file = hadoop.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    reader = hadoop.ParquetFileReader.open(input_file)
    try:
        fields = reader.getFileMetaData().getSchema().getFields()
        if "TIMESTAMP(NANOS" not in fields.toString():
            return []
        logical_types = {
            field.getName(): str(field.getLogicalTypeAnnotation()) for field in fields
        }
        return [
            name
            for name, dtype in logical_types.items()
            if dtype.startswith("TIMESTAMP(NANOS")
        ]
    finally:
        reader.close()
