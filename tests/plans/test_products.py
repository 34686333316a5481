from pathlib import Path

from tablecraft.plans.products import run_import_products
from tests.support import assert_rows_equal


def test_imports_csv_export_as_typed_table(spark, folder):
    csv_text = '1,"Tea, ""green"" ",Null,2.5\r\n2,Null,Null,Null'
    Path(folder("products.csv")).write_text(csv_text, encoding="utf-8-sig")
    products = run_import_products(spark, folder("products.csv"), folder("out"))
    assert_rows_equal(
        products, [(1, 'Tea, "green" ', None, 2.5), (2, None, None, None)]
    )
