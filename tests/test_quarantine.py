"""Rows that break no rule stay readable with their own columns. All rows are made up."""

from __future__ import annotations

import datetime as dt

from martforge.plans import quarantine
from tests.test_rules import header_rows


def test_clean_rows_keep_their_columns(spark, tmp_path):
    day = dt.datetime(2013, 1, 5)
    good = dict(order_date=day, due_date=day, modified_date=day, territory_id=1)
    header = header_rows(spark, [
        dict(good, sales_order_id=1), dict(good, sales_order_id=2, customer_id=99), dict(good, sales_order_id=3),
    ])
    customers = spark.createDataFrame([(1,)], "customer_id long")
    territories = spark.createDataFrame([(1,)], "territory_id int")
    methods = spark.createDataFrame([(1,)], "ship_method_id int")
    broken = quarantine.quarantine_order_headers(spark, header, customers, territories, methods, str(tmp_path))
    assert {r.sales_order_id for r in broken.collect()} == {2}
    clean = quarantine.read_clean(spark, str(tmp_path), "order_headers")
    assert clean.columns == header.columns
    assert sorted(clean.collect()) == sorted(header.where("sales_order_id != 2").collect())
