"""Queries that audit the raw employee records."""

from pyspark.sql import DataFrame, SparkSession

from tablecraft.functions.text import contains_text
from tablecraft.operators.profile import table_profile, value_domains
from tablecraft.plans import employees
from tablecraft.sources.csv_files import write_csv
from tablecraft.sources.scratch import generate_scratch_path
from tablecraft.sources.tables import read_table


def read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_records", employees.EMPLOYEE_SCHEMA)


RECORDS_CTE = """
WITH records AS (
    SELECT * REPLACE (
        if(isnan(driving_commuter_distance), NULL, driving_commuter_distance)
            AS driving_commuter_distance,
        if(isnan(annual_salary), NULL, annual_salary) AS annual_salary
    )
    FROM employee_records
), cells AS (
    SELECT column_name, value, column_type
    FROM (SELECT COLUMNS(*)::VARCHAR FROM records)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE employee_records) USING (column_name)
)
"""


def employee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table's shape, column types, missing values and duplicate rows."""
    return table_profile(read_employees(spark, data_dir))


EMPLOYEE_PROFILE_SQL = f"""{RECORDS_CTE}
SELECT column_name,
       CASE column_type
           WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type)
       END AS data_type,
       count(*) - count(value) AS missing_count, count(*) AS row_count,
       (count(*) OVER ())::INT AS column_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM records)) AS duplicate_rows
FROM cells
GROUP BY column_name, column_type
"""


def employee_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for every column to reveal inconsistent spellings and outliers."""
    return value_domains(read_employees(spark, data_dir))


EMPLOYEE_VALUE_DOMAINS_SQL = f"""{RECORDS_CTE}
SELECT column_name, CASE WHEN column_type <> 'DOUBLE' THEN value END AS text_value,
       CASE WHEN column_type = 'DOUBLE' THEN value::DOUBLE END AS number_value,
       count(*) AS row_count
FROM cells
GROUP BY ALL
"""


def employee_rule_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the records violating each rule and write pre- and post-cleaning counts to CSV."""
    records = read_employees(spark, data_dir)
    write_csv(
        employees.count_violations(records),
        output or generate_scratch_path(spark, "violations"),
    )
    return employees.find_rule_violations(records)


EMPLOYEE_RULE_VIOLATIONS_SQL = f"""{RECORDS_CTE}, once AS (SELECT DISTINCT * FROM records)
SELECT 'incomplete' AS rule_name, *
FROM (FROM once EXCEPT FROM once WHERE COLUMNS(*) IS NOT NULL)
UNION ALL SELECT 'negative_distance', * FROM once WHERE driving_commuter_distance < 0
UNION ALL SELECT 'negative_salary', * FROM once WHERE annual_salary < 0
UNION ALL SELECT 'not_full_time', * FROM once WHERE hours_weekly <> 40
UNION ALL SELECT 'odd_pay_method', * FROM once
WHERE regexp_matches(lower(paycheck_method), 'mail|direct')
  AND paycheck_method NOT IN ('Mail Check', 'Direct Deposit')
"""


def employees_paid_by_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records whose pay method contains "mail", for review before standardization."""
    return read_employees(spark, data_dir).filter(
        contains_text("paycheck_method", "mail")
    )


EMPLOYEES_PAID_BY_MAIL_SQL = (
    "SELECT * FROM employee_records WHERE paycheck_method ILIKE '%mail%'"
)


def employee_hours_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by employee number bin and weekly hours."""
    return employees.hours_by_employee_number(read_employees(spark, data_dir))


EMPLOYEE_HOURS_OUTLIERS_SQL = """
WITH worked AS (
    SELECT employee_number AS n, hours_weekly,
           (min(n) OVER ())::DOUBLE AS low, (max(n) OVER ())::DOUBLE AS high
    FROM employee_records
    WHERE hours_weekly IS NOT NULL
)
SELECT CASE WHEN n IS NULL THEN NULL WHEN low = high THEN 0
            ELSE least(floor((n - low) * 20 / (high - low)), 19) END::INT AS number_bin,
       hours_weekly, count(*) AS records, min(n) AS lowest_number, max(n) AS highest_number
FROM worked
GROUP BY ALL
"""
