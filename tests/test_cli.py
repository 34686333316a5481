from datetime import date

import pytest

from tablecraft import cli
from tablecraft.plans.clickstream import LOG_SCHEMA
from tests.records import play
from tests.support import assert_rows_equal, write_lines


def parse_args(*argv):
    return cli.build_parser().parse_args(argv)


def test_converts_arguments_to_job_parameter_types():
    backfill_args = parse_args(
        "star-backfill",
        "log/{date}",
        "songs",
        "out",
        "2024-12-30",
        "--log-fields",
        '["$.a"]',
    )
    assert (backfill_args.first_date, backfill_args.last_date) == (
        date(2024, 12, 30),
        None,
    )
    assert backfill_args.log_fields == ["$.a"]
    model_args = parse_args(
        "sales-model", "in", "out", "--no-by-city", "--test-share", "0.5"
    )
    assert (model_args.by_city, model_args.test_share, model_args.seed) == (
        False,
        0.5,
        42,
    )
    assert (
        parse_args("consent-append", "in", "out", "--rule", "not_null").rule
        == "not_null"
    )


def test_parses_spark_conf_before_job_name():
    args = parse_args("--conf", "a=1", "--conf", "b=x=y", "quarantine", "lake")
    assert dict(args.conf) == {"a": "1", "b": "x=y"}
    with pytest.raises(SystemExit, match="2"):
        parse_args("--conf", "a", "quarantine", "lake")


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_help_includes_docstring(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        parse_args(job, "--help")
    assert cli.JOBS[job].__doc__.split()[0] in capsys.readouterr().out


def test_job_runs_and_prints_result(spark, folder, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    write_lines(folder("log", "a.json"), play(plan_level="paid"))
    cli.main(["listener-upsert", folder("log"), folder("listeners"), "--show", "5"])
    assert "paid" in capsys.readouterr().out


def test_report_accepts_options_and_saves_result(spark, table, folder, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    table(LOG_SCHEMA, play()).write.parquet(folder("listen_log.parquet"))
    options = ["--time-zone", "Europe/Berlin", "--save", folder("out")]
    cli.main(["report", "plays-by-hour", folder(), *options])
    assert_rows_equal(spark.read.parquet(folder("out")), [(1, 1)])
