"""Data quality checks and cleaning for employee records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.numbers import equal_width_bin
from tablecraft.functions.text import contains_text
from tablecraft.operators import cleaning
from tablecraft.operators.joins import merge_on
from tablecraft.sources.csv_files import read_csv_by_name, write_csv
from tablecraft.sources.folders import require_no_overlap

EMPLOYEE_SCHEMA = """
    employee_number bigint, age int, job_role string, turnover string, hours_weekly int,
    paycheck_method string, driving_commuter_distance double, annual_salary double
"""

FULL_TIME_HOURS = 40

# Maps a pay method substring to its canonical label. If both match, the first takes precedence.
PAY_METHOD_LABELS = {"mail": "Mail Check", "direct": "Direct Deposit"}

# Maps each rule name to the column that must be non-negative.
NEGATIVE_VALUE_RULES = {
    "negative_distance": "driving_commuter_distance",
    "negative_salary": "annual_salary",
}


def _negative_value_conditions() -> dict[str, Column]:
    return {rule: F.col(name) < 0 for rule, name in NEGATIVE_VALUE_RULES.items()}


def violation_conditions(df: DataFrame) -> dict[str, Column]:
    """Return the violation condition for each cleaning rule, keyed by rule name.

    A null violates only the ``incomplete`` rule.
    """
    keyword_matches = F.array(
        *(contains_text("paycheck_method", word) for word in PAY_METHOD_LABELS)
    )
    is_canonical = F.col("paycheck_method").isin(list(PAY_METHOD_LABELS.values()))
    return {
        "incomplete": cleaning.is_incomplete(df),
        **_negative_value_conditions(),
        "not_full_time": F.col("hours_weekly") != FULL_TIME_HOURS,
        "odd_pay_method": F.array_contains(keyword_matches, True) & ~is_canonical,
    }


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Replace NaN with null and drop duplicate records."""
    return cleaning.nan_to_null(df).distinct()


def clean_employees(df: DataFrame) -> DataFrame:
    """Keep distinct, complete, full-time records, fix negative values and standardize pay methods.

    Deduplication runs first, so records that become identical only after a fix are all retained.
    """
    filtered_df = (
        cleaning.drop_missing(df)
        .filter(F.col("hours_weekly") == FULL_TIME_HOURS)
        .distinct()
    )
    repaired_df = cleaning.repair_sign(filtered_df, list(NEGATIVE_VALUE_RULES.values()))
    return cleaning.canonicalize_labels(
        repaired_df, "paycheck_method", PAY_METHOD_LABELS
    )


def find_rule_violations(df: DataFrame) -> DataFrame:
    """Return one row per distinct record and violated rule, with values left uncorrected."""
    return cleaning.rule_violations(deduplicate_records(df), violation_conditions(df))


def count_violations(df: DataFrame) -> DataFrame:
    """Count violations per rule in the deduplicated input and in the cleaned output."""
    before_df, after_df = (
        cleaning.violation_counts(stage_df, violation_conditions(df))
        for stage_df in (deduplicate_records(df), clean_employees(df))
    )
    return merge_on(before_df, after_df, ["rule_name"], ("_before", "_after"))


def hours_by_employee_number(df: DataFrame, bins: int = 20) -> DataFrame:
    """Count records by equal-width bin of ``employee_number`` and by ``hours_weekly``.

    Hours are not binned, so a single outlier stays visible. Records without an employee number get
    a null bin.
    """
    employee_number = F.col("employee_number")
    hours_df = df.dropna(subset="hours_weekly")
    low, high = (
        float(bound or 0)
        for bound in hours_df.agg(
            F.min(employee_number), F.max(employee_number)
        ).first()
    )
    number_bin = equal_width_bin(employee_number, low, high, bins).alias("number_bin")
    return hours_df.groupBy(number_bin, "hours_weekly").agg(
        F.count("*").alias("records"),
        F.min(employee_number).alias("lowest_number"),
        F.max(employee_number).alias("highest_number"),
    )


def run_clean_employees(
    spark: SparkSession, source: str, output: str, line_breaks: bool = True
) -> DataFrame:
    """Clean an employee CSV and write it as CSV. Fails if a negative distance or salary remains."""
    require_no_overlap(spark, output, source)
    cleaned_df = clean_employees(
        read_csv_by_name(spark, source, EMPLOYEE_SCHEMA, line_breaks)
    )
    return write_csv(
        cleaning.enforce_rules(cleaned_df, _negative_value_conditions()), output
    )
