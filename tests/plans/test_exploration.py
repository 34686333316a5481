import math

from tablecraft.plans.churn import SUBSCRIBER_SCHEMA
from tablecraft.plans.exploration import AGE_BINS, run_exploration
from tablecraft.sources.csv_files import read_csv
from tablecraft.sources.tables import as_struct
from tests.support import assert_rows_equal


def test_undefined_statistics_are_null_and_outputs_are_still_written(
    spark, table, folder
):
    schema = as_struct(SUBSCRIBER_SCHEMA)
    base_row = {
        field.name: "x" if field.dataType.typeName() == "string" else 1
        for field in schema
    }
    rows = [
        base_row,
        base_row,
        base_row | {"age": 6},
        base_row | {"tenure": math.inf},
        base_row | {"item8": None},
    ]
    table(SUBSCRIBER_SCHEMA, *rows).write.parquet(folder("in"))
    assert_rows_equal(
        run_exploration(spark, folder("in"), folder("out")),
        [(5, 3, None, None, 0.0, 1.0)],
    )

    def read_output(name):
        return read_csv(spark, folder("out", name), infer_types=True)

    for stage, missing_count in (("before", 1), ("after", 0)):
        profile = read_output("profiles").filter(
            f"subset = '{stage}' AND column_name = 'item8'"
        )
        assert_rows_equal(
            profile.select("missing_count", "duplicate_rows"), [(missing_count, 1)]
        )
    expected_counts = {
        "age_histogram": AGE_BINS,
        "charge_histogram": 1,
        "densities": 200,
        "age_charge_grid": 2,
    }
    assert {
        name: read_output(name).count() for name in expected_counts
    } == expected_counts
    assert_rows_equal(read_output("gender_area_counts"), [("x", "x", 3)])
