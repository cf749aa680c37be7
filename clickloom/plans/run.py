"""Context shared by the stages of a pipeline run: inputs, settings and the output directory."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickloom.features.spending import DEFAULT_AS_OF
from clickloom.modeling.boosting import TreeSettings
from clickloom.reporting import Report
from clickloom.sources.inputs import TEST, TRAIN, Inputs
from clickloom.sources.workspace import make_scratch_folder

SPLITS = {"train": TRAIN, "test": TEST}

PROFILE = "profile"
FEATURE_TABLES = "feature_tables"
FEATURES = {split: f"{split}_features" for split in SPLITS}
PREPROCESSING = "preprocessing"
PREPROCESSED = {split: f"{split}_preprocessed" for split in SPLITS}
MODEL = "model"
IMPORTANCE = "feature_importance"
TRAINING_PREDICTIONS = "training_predictions"


@dataclass(frozen=True)
class Run:
    """Run context. ``as_of`` is the recency reference time; ``strict`` fails on unparseable keys."""

    inputs: Inputs
    output_dir: str
    as_of: datetime = DEFAULT_AS_OF
    strict: bool = False
    settings: TreeSettings = TreeSettings()

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        **options,
    ) -> "Run":
        """Create a run that writes to ``output_dir``, or to a scratch directory if omitted."""
        return cls(
            Inputs(spark, data_dir),
            output_dir or make_scratch_folder(spark, "run"),
            **options,
        )

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.output_dir}/{name}"

    def stored(self, name: str) -> DataFrame:
        """Read a Parquet table written by an earlier stage."""
        return self.spark.read.parquet(self.path(name))

    def report(self, name: str) -> Report:
        """Create a report in the output directory."""
        return Report(self.spark, self.output_dir, name)
