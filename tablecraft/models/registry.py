"""An append-only Parquet table of training runs and their models."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.models.linear import LinearModel
from tablecraft.sources.tables import create_small_dataframe

RUN_SCHEMA = """
    run_id string, run_name string, recorded_at timestamp,
    parameters map<string, string>, metrics map<string, double>,
    intercept double, features array<string>, weights array<double>
"""


@dataclass(frozen=True)
class Run:
    """A recorded training run with its parameters, metrics and model."""

    run_id: str
    run_name: str
    parameters: Mapping[str, str]
    metrics: Mapping[str, float | None]
    model: LinearModel


@dataclass(frozen=True)
class RunRegistry:
    """Stores each run in a new one-row file, so writes are atomic and leave earlier runs intact."""

    spark: SparkSession
    path: str

    def record(
        self,
        run_name: str,
        model: LinearModel,
        parameters: Mapping[str, object],
        metrics: Mapping[str, float | None],
    ) -> str:
        """Store a run and return its generated ID."""
        run_id = uuid.uuid4().hex
        param_strings = {name: str(value) for name, value in parameters.items()}
        model_fields = (
            model.intercept,
            list(model.weights),
            list(model.weights.values()),
        )
        row = (
            run_id,
            run_name,
            datetime.now(UTC),
            param_strings,
            dict(metrics),
            *model_fields,
        )
        create_small_dataframe(self.spark, [row], RUN_SCHEMA).write.mode(
            "append"
        ).parquet(self.path)
        return run_id

    def runs(self) -> DataFrame:
        """Return all recorded runs."""
        return self.spark.read.schema(RUN_SCHEMA).parquet(self.path)

    def load(self, run_id: str | None = None) -> Run:
        """Load a run and its model for scoring. Defaults to the latest run."""
        runs_df = (
            self.runs().filter(F.col("run_id") == run_id) if run_id else self.runs()
        )
        row = runs_df.orderBy(F.desc("recorded_at")).first()
        if row is None:
            raise KeyError(f"no run {run_id or 'at all'} is recorded in {self.path}")
        model = LinearModel(row.intercept, dict(zip(row.features, row.weights)))
        return Run(row.run_id, row.run_name, row.parameters, row.metrics, model)
