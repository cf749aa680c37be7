"""Human-readable reports for job runs."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickloom.session import run_concurrently
from clickloom.sources import files
from clickloom.sources.csv_files import write_csv

logger = logging.getLogger(__name__)

# Maximum padded column width. Longer cells are shown in full without widening other rows.
MAX_PADDING = 60


class Report:
    """A report of notes and tables, logged and saved to ``<output_dir>/reports/<name>.txt``."""

    def __init__(self, spark: SparkSession, output_dir: str, name: str):
        self.spark = spark
        self.path = f"{output_dir}/reports/{name}.txt"
        self._attachments = f"{output_dir}/reports/{name}"
        self._sections: list[Callable[[], str]] = []

    def note(self, text: str) -> "Report":
        """Add a line of text."""
        self._sections.append(lambda: text)
        return self

    def table(self, title: str, df: DataFrame) -> "Report":
        """Add a full table whose row count is bounded by the schema, e.g. one row per column."""
        self._sections.append(lambda: _render_table(title, df))
        return self

    def preview(self, title: str, df: DataFrame, num_rows: int) -> "Report":
        """Add the first ``num_rows`` rows of a table. Sort it first if row selection matters."""
        return self.table(f"{title} (first {num_rows})", df.limit(num_rows))

    def attach(self, title: str, df: DataFrame) -> "Report":
        """Attach a potentially large table as a full CSV export and add its path to the report."""

        def write_attachment() -> str:
            path = f"{self._attachments}/{title.lower().replace(' ', '_')}"
            write_csv(df, path)
            return f"{title}: {path}"

        self._sections.append(write_attachment)
        return self

    def publish(self) -> None:
        """Compute the sections concurrently, then log and save the report."""
        text = "\n\n".join(run_concurrently(self.spark, self._sections)) + "\n"
        logger.info("%s\n%s", self.path, text)
        files.write_text(self.spark, self.path, text)


def _render_table(title: str, df: DataFrame) -> str:
    lines = [
        df.columns,
        *([_format_cell(value) for value in row] for row in df.collect()),
    ]
    widths = [min(max(map(len, column)), MAX_PADDING) for column in zip(*lines)]
    aligned = ["  ".join(map(str.ljust, line, widths)).rstrip() for line in lines]
    return "\n".join([title, "-" * len(title), *aligned])


def _format_cell(value: object) -> str:
    if value is None:
        return "null"
    return (
        f"{value:.6g}"
        if isinstance(value, float)
        else " ".join(str(value).splitlines())
    )
