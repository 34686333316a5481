"""Write a job's outputs concurrently."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablecraft.session import run_concurrently
from tablecraft.sources.csv_files import write_csv
from tablecraft.sources.folders import join_path

Output = DataFrame | Callable[[], DataFrame]


def write_outputs(
    spark: SparkSession,
    root: str,
    outputs: Mapping[str, Output],
    write: Callable[[DataFrame, str], DataFrame] = write_csv,
) -> dict[str, DataFrame]:
    """Concurrently overwrite one directory per output under ``root`` and return the written data.

    Pass an output as a callable if building it triggers Spark jobs, so those also run concurrently.
    """

    def write_output(name: str, output: Output) -> DataFrame:
        return write(
            output if isinstance(output, DataFrame) else output(), join_path(root, name)
        )

    stored_dfs = run_concurrently(
        spark, [partial(write_output, *item) for item in outputs.items()]
    )
    return dict(zip(outputs, stored_dfs))
