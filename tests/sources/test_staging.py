from datetime import date

import pytest

from tablecraft.sources.catalog import external_table
from tablecraft.sources.staging import list_available_dates, stage_json
from tests.support import SPARK_EXCEPTIONS, assert_rows_equal, write_lines

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 3)


@pytest.fixture
def template(spark, folder, name):
    external_table(
        spark, name, "id int, label string, run_date date", folder("staging")
    )
    path_template = folder("export-2020-02-02", "{date}")
    write_lines(
        f"{path_template.format(date=FIRST)}/a.json",
        {"id": "7", "label": ""},
        {"id": ""},
    )
    write_lines(
        f"{path_template.format(date=SECOND)}/x/b.json",
        {"id": 8, "user": {"tags": ["t"]}},
        "",
    )
    write_lines(f"{path_template.format(date='undated')}/c.json", {"id": 9})
    return path_template


def test_staging_overwrites_table_with_all_or_selected_dates(spark, name, template):
    all_rows = [(7, "", FIRST), (None, None, FIRST), (8, None, SECOND), (9, None, None)]
    assert_rows_equal(stage_json(spark, name, template), all_rows)
    assert_rows_equal(stage_json(spark, name, template, [SECOND]), [(8, None, SECOND)])


def test_maps_fields_by_json_path(spark, name, template):
    staged_df = stage_json(
        spark, name, template, [SECOND], fields=["$['id']", "$.user.tags[0]"]
    )
    assert_rows_equal(staged_df, [(8, "t", SECOND)])
    with pytest.raises(ValueError, match="1 JSON paths"):
        stage_json(spark, name, template, fields=["$.id"])


def test_malformed_line_fails_load(spark, name, template):
    write_lines(f"{template.format(date=FIRST)}/cut.json", '{"id": 1')
    with pytest.raises(SPARK_EXCEPTIONS):
        stage_json(spark, name, template)


def test_lists_available_dates_within_range(spark, template):
    assert list_available_dates(spark, template, date.min, date.max) == [FIRST, SECOND]
    assert list_available_dates(
        spark, template, date(2024, 1, 2), date(2024, 1, 9)
    ) == [SECOND]
    with pytest.raises(ValueError, match="has no"):
        list_available_dates(spark, "logs", FIRST, SECOND)
