"""Queries over the three landing tables in the sensor data lake."""

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators.joins import join_missing
from tablecraft.operators.profile import duplicate_keys, value_counts
from tablecraft.plans import sensors
from tablecraft.sources.tables import read_table


def read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_landing", sensors.CUSTOMER_SCHEMA)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accelerometer_landing", sensors.READING_SCHEMA)


def read_device_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "step_trainer_landing", sensors.DEVICE_SCHEMA)


TRUSTED_CUSTOMERS_CTE = """
WITH first_registrations AS (
    SELECT * FROM customer_landing
    QUALIFY row_number() OVER (
        PARTITION BY email
        ORDER BY registration_date NULLS FIRST, customer_name NULLS FIRST, phone NULLS FIRST,
                 birth_day NULLS FIRST, serial_number NULLS FIRST, last_update_date NULLS FIRST,
                 share_with_research_as_of_date NULLS FIRST,
                 share_with_public_as_of_date NULLS FIRST
    ) = 1
), trusted AS (
    SELECT * FROM first_registrations WHERE share_with_research_as_of_date IS NOT NULL
)
"""


def connected_readings_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows from joining consenting registrations to raw phone and device readings."""
    return sensors.count_joined_readings(
        read_registrations(spark, data_dir),
        read_readings(spark, data_dir),
        read_device_rows(spark, data_dir),
    )


CONNECTED_READINGS_COUNT_SQL = """
SELECT count(*) AS connected_rows,
       (SELECT count(DISTINCT email) FROM customer_landing) AS distinct_emails
FROM customer_landing c
JOIN accelerometer_landing a ON a.user_email = c.email
JOIN step_trainer_landing s
  ON s.serial_number = c.serial_number AND s.sensor_reading_time = a.time_stamp
WHERE c.share_with_research_as_of_date IS NOT NULL
"""


def connected_readings_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate registrations by email and join them to distinct phone and device readings."""
    return sensors.join_customer_readings(
        read_registrations(spark, data_dir),
        read_readings(spark, data_dir),
        read_device_rows(spark, data_dir),
    )


CONNECTED_READINGS_EXTRACT_SQL = f"""{TRUSTED_CUSTOMERS_CTE}
SELECT DISTINCT c.*, a.time_stamp, a.x, a.y, a.z, s.distance_from_object
FROM first_registrations c
JOIN accelerometer_landing a ON a.user_email = c.email
JOIN step_trainer_landing s
  ON s.serial_number = c.serial_number AND s.sensor_reading_time = a.time_stamp
"""


def training_same_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join device and phone readings by customer and timestamp, for consenting customers only."""
    return sensors.build_same_person_pairs(
        read_device_rows(spark, data_dir),
        read_readings(spark, data_dir),
        sensors.trusted_customers(read_registrations(spark, data_dir)),
    )


TRAINING_SAME_PERSON_SQL = f"""{TRUSTED_CUSTOMERS_CTE}
SELECT s.*, a.*
FROM trusted c
JOIN accelerometer_landing a ON a.user_email = c.email
JOIN step_trainer_landing s
  ON s.serial_number = c.serial_number AND s.sensor_reading_time = a.time_stamp
"""


def step_trainer_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (reading time, serial number) keys that would fan out downstream joins."""
    key_cols = ["sensor_reading_time", "serial_number"]
    return duplicate_keys(read_device_rows(spark, data_dir), key_cols)


STEP_TRAINER_DUPLICATE_KEYS_SQL = """
SELECT sensor_reading_time, serial_number, count(*) AS copies
FROM step_trainer_landing
GROUP BY ALL
HAVING count(*) > 1
"""


def unregistered_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count phone readings for each email with no registration, and therefore no consent."""
    counts_df = value_counts(read_readings(spark, data_dir), ["user_email"], "readings")
    return join_missing(
        counts_df, read_registrations(spark, data_dir), {"user_email": "email"}
    )


UNREGISTERED_SENDERS_SQL = """
SELECT user_email, count(*) AS readings
FROM accelerometer_landing
WHERE NOT EXISTS (SELECT 1 FROM customer_landing WHERE email = user_email)
GROUP BY ALL
"""
