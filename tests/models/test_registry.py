from pathlib import Path

import pytest

from tablecraft.models.linear import LinearModel
from tablecraft.models.registry import Run, RunRegistry


def test_runs_round_trip_and_existing_files_are_unchanged(spark, folder):
    registry = RunRegistry(spark, folder("runs"))
    model = LinearModel(0.1 + 0.2, {"z": 1e-300, "a": -7.0})
    first_id = registry.record(
        "same name", model, {"seed": 42}, {"mse": 1.5, "mape": None}
    )
    files = {path: path.read_bytes() for path in Path(folder("runs")).glob("*.parquet")}
    second_id = registry.record("same name", LinearModel(1.0, {}), {}, {})

    assert len(files) == 1
    assert all(path.read_bytes() == content for path, content in files.items())
    assert registry.load(first_id) == Run(
        first_id, "same name", {"seed": "42"}, {"mse": 1.5, "mape": None}, model
    )
    assert registry.load(second_id).model == LinearModel(1.0, {})
    with pytest.raises(KeyError):
        registry.load("unknown")
