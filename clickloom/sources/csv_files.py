"""Read and write standard CSV: UTF-8, a header row, and quotes escaped by doubling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.sources import files
from clickloom.sources.literals import create_small_df

# Spark's defaults escape with backslashes and trim values on write; both would alter text.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches a line that ends inside a quoted field. A mid-field quote does not start a quoted field.
UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Overwrite ``path`` with CSV part files. The file names preserve any sort order."""
    df.write.mode("overwrite").options(**DIALECT, quoteAll=quote_all).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_types: bool = True,
    free_text: bool = False,
) -> DataFrame:
    """Read a CSV file or directory. Empty strings are read as null.

    Without a schema, types are inferred, or all columns are strings if ``infer_types`` is false.

    Files are read line by line so that they are splittable, and blank lines are skipped.
    Multiline mode, which reads each file whole, is used only if ``free_text`` is set or a quoted
    field contains a line break. File size does not affect the choice.
    """
    multi_line = free_text or _has_quoted_line_breaks(spark, path)
    reader = spark.read.options(**DIALECT, multiLine=multi_line, mode="FAILFAST")
    return reader.csv(path, schema=schema, inferSchema=schema is None and infer_types)


def read_optional_csv(
    spark: SparkSession, path: str, fallback_schema: str, free_text: bool = False
) -> DataFrame:
    """Read a CSV input as strings. A missing or blank file yields no rows; other errors raise."""
    if files.exists(spark, path):
        df = read_csv(spark, path, infer_types=False, free_text=free_text)
        if df.columns:
            return df
    return create_small_df(spark, [], fallback_schema)


def store_csv(df: DataFrame, path: str, free_text: bool = False) -> DataFrame:
    """Write a DataFrame as CSV and read it back."""
    if len(df.columns) == 1:
        # Without quoting, a single null or space is written as a blank line and skipped on read.
        write_csv(df.select(df[0].cast("string")).fillna(""), path, quote_all=True)
    else:
        write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema, free_text=free_text)


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    line = F.col("value")
    return (
        spark.read.text(path)
        .filter(line.contains('"') & line.rlike(UNCLOSED_QUOTE_PATTERN))
        .count()
        > 0
    )
