import os
from functools import partial

from tablecraft.plans.lakehouse import run_customer_curated
from tablecraft.plans.sensors import CONSENT_COLUMN
from tablecraft.streaming import sensors
from tests.records import MISTYPED_OPT_OUT_RECORDS, make_registration
from tests.support import assert_rows_equal, get_file_mtimes, write_lines


def test_ingests_each_registration_file_once_regardless_of_age(
    spark, folder, lose_last_commit
):
    run = partial(
        sensors.ingest_consenting,
        spark,
        folder("in"),
        folder("out"),
        folder("progress"),
    )
    write_lines(
        folder("in", "a", "1.json"),
        make_registration("a", 1, consent=0),
        make_registration("b", 1),
    )
    assert run().count() == 1
    lose_last_commit()
    assert run().count() == run().count() == 1
    write_lines(folder("in", "b", "2.json"), make_registration("a", 1, consent=0))
    os.utime(folder("in", "b", "2.json"), (1e9, 1e9))
    assert run().count() == 2


def test_batch_jobs_read_committed_stream_output(spark, folder):
    write_lines(
        folder("customers", "1.json"),
        *(make_registration(email, 1, consent=1) for email in "aab"),
    )
    write_lines(folder("in", "1.json"), {"user_email": "a"}, {"user_email": "A"}, {})
    paths = map(folder, ("in", "customers", "out", "progress"))
    assert_rows_equal(
        sensors.ingest_trusted_readings(spark, *paths).select("user_email"), [("a",)]
    )

    write_lines(folder("out", "part-of-a-failed-batch.json"), {"user_email": "b"})
    curated_df = run_customer_curated(
        spark, folder("customers"), folder("out"), folder("curated")
    )
    assert_rows_equal(curated_df.select("email"), [("a",), ("a",)])


def test_late_files_insert_update_and_delete_trusted_customers(
    spark, folder, lose_last_commit
):
    def run():
        paths = map(folder, ("in", "out", "progress"))
        return sensors.merge_trusted_customers(spark, *paths).select(
            "email", CONSENT_COLUMN
        )

    os.mkdir(folder("in"))
    assert_rows_equal(run(), [])
    initial_records = [
        make_registration(email, 5, consent=5)
        for email in ("kept", "replaced", "removed")
    ]
    write_lines(
        folder("in", "1.json"), *initial_records, make_registration("refused", 5)
    )
    assert_rows_equal(run(), [("kept", 5), ("replaced", 5), ("removed", 5)])

    earlier_records = [
        make_registration("replaced", 1, consent=1),
        make_registration("removed", 1),
    ]
    later_records = [
        make_registration("refused", 9, consent=9),
        make_registration("new", 9, consent=9),
    ]
    write_lines(folder("in", "2.json"), *earlier_records, *later_records)
    for _ in range(2):
        assert_rows_equal(run(), [("kept", 5), ("replaced", 1), ("new", 9)])
        lose_last_commit()


def test_honors_mistyped_opt_out_and_quarantines_malformed_lines_once(spark, folder):
    write_lines(folder("in", "1.json"), *MISTYPED_OPT_OUT_RECORDS)
    for _ in range(2):
        trusted_df = sensors.merge_trusted_customers(
            spark, *map(folder, ("in", "out", "progress"))
        )
    assert_rows_equal(trusted_df.select("email"), [("willing",)])
    quarantined_df = spark.read.json(folder("progress", "quarantine", "lines"))
    assert_rows_equal(quarantined_df.select("line"), [MISTYPED_OPT_OUT_RECORDS[-1:]])


def test_inserting_customer_does_not_rewrite_existing_files(spark, folder):
    run = partial(
        sensors.merge_trusted_customers, spark, *map(folder, ("in", "out", "progress"))
    )

    def get_part_file_mtimes():
        mtimes = get_file_mtimes(folder("out")) | get_file_mtimes(
            folder("progress", "first_registrations")
        )
        return {path: mtime for path, mtime in mtimes.items() if "/part-" in path}

    write_lines(
        folder("in", "1.json"),
        *(make_registration(f"c{n}", 1, consent=1) for n in range(50)),
    )
    run()
    mtimes_before = get_part_file_mtimes()
    write_lines(folder("in", "2.json"), make_registration("new", 2, consent=2))
    assert run().count() == 51
    assert mtimes_before.items() < get_part_file_mtimes().items()
