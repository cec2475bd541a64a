"""Hand-worked cases for the mart's rules: calendar numbering, money rounding,
order filtering, customer naming and dimension decoding.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.functions import net_amount, uplift_amount
from martforge.operators import calendar, dimensions, facts, reports
from martforge.sources import REQUIRED_COLUMNS

D = Decimal


def _schema(table: str) -> str:
    types = {"timestamp": "timestamp_ntz"}
    return ", ".join(f"{c} {types.get(t, t)}" for c, t in REQUIRED_COLUMNS[table])


def header_rows(spark, rows):
    cols = [c for c, _ in REQUIRED_COLUMNS["sales_order_header"]]
    full = []
    for r in rows:
        base = dict.fromkeys(cols)
        base.update(revision_number=1, status=5, ship_method_id=1, customer_id=1, online_order_flag=True,
                    due_date=dt.datetime(2013, 1, 1), modified_date=dt.datetime(2013, 1, 1))
        base.update(r)
        full.append(tuple(base[c] for c in cols))
    return spark.createDataFrame(full, _schema("sales_order_header"))


def line_rows(spark, rows):
    cols = [c for c, _ in REQUIRED_COLUMNS["sales_order_detail"]]
    full = []
    for r in rows:
        base = dict.fromkeys(cols)
        base.update(special_offer_id=1, product_id=1, modified_date=dt.datetime(2013, 1, 1))
        base.update(r)
        full.append(tuple(base[c] for c in cols))
    return spark.createDataFrame(full, _schema("sales_order_detail"))


@pytest.mark.parametrize(
    "day, key, name, weekday, week, iso",
    [
        ("2000-12-31", 20001231, "Sunday", 1, 54, 52),
        ("2011-01-01", 20110101, "Saturday", 7, 1, 52),
        ("2011-01-02", 20110102, "Sunday", 1, 2, 52),
        ("2012-02-29", 20120229, "Wednesday", 4, 9, 9),
        ("2012-12-31", 20121231, "Monday", 2, 53, 1),
        ("2016-01-01", 20160101, "Friday", 6, 1, 53),
    ],
)
def test_calendar_numbering(spark, day, key, name, weekday, week, iso):
    cal = calendar.dim_calendar(spark, "2000-01-01", 17)
    row = cal.where(F.col("date") == F.lit(day).cast("date")).first()
    assert (row["date_key"], row["day_name"], row["day_of_week"], row["week_of_year"], row["iso_week"]) == (
        key, name, weekday, week, iso,
    )


def test_calendar_length_and_bounds(spark):
    assert calendar.dim_calendar(spark).count() == 2557
    assert calendar.dim_calendar(spark, years=4).count() == 1461
    assert calendar.calendar_end(dt.date(2012, 2, 29), 1) == dt.date(2013, 2, 27)
    with pytest.raises(ValueError):
        calendar.dim_calendar(spark, years=0)


def test_amounts_round_once(spark):
    rows = [(2, D("10.0000"), D("0.0000")), (3, D("10.0050"), D("0.1500")), (1, D("0.0001"), D("0.5001")),
            (1, D("5.0000"), None)]
    df = spark.createDataFrame(rows, "q int, p decimal(19,4), d decimal(5,4)")
    got = df.select(
        net_amount(F.col("q"), F.col("p"), F.col("d")).alias("net"),
        uplift_amount(F.col("q"), F.col("p"), F.col("d")).alias("up"),
    ).collect()
    assert [(r["net"], r["up"]) for r in got] == [
        (D("20.0000"), D("20.0000")), (D("25.5128"), D("34.5173")), (D("0.0000"), D("0.0002")), (None, None),
    ]


def test_order_rules(spark):
    headers = header_rows(spark, [
        dict(sales_order_id=1, order_date=dt.datetime(2013, 5, 1), ship_date=dt.datetime(2013, 5, 4),
             sales_person_id=7, territory_id=1),
        dict(sales_order_id=2, order_date=dt.datetime(2013, 6, 1, 23, 59), ship_date=dt.datetime(2013, 6, 2, 0, 1),
             territory_id=1),
        dict(sales_order_id=3, order_date=dt.datetime(2016, 1, 1), territory_id=1),
        dict(sales_order_id=4, order_date=dt.datetime(2013, 7, 1), territory_id=None),
        dict(sales_order_id=5, order_date=dt.datetime(2013, 7, 2), territory_id=1, online_order_flag=None),
        dict(sales_order_id=6, order_date=dt.datetime(2013, 7, 3), territory_id=1),
    ])
    lines = line_rows(spark, [
        dict(sales_order_id=1, sales_order_detail_id=11, order_qty=2, unit_price=D("10.0000"),
             unit_price_discount=D("0.0000"), line_total=D("20.000000")),
        dict(sales_order_id=1, sales_order_detail_id=10, order_qty=3, unit_price=D("10.0050"),
             unit_price_discount=D("0.1500"), line_total=D("25.512750")),
        dict(sales_order_id=2, sales_order_detail_id=20, order_qty=1, unit_price=D("1.0000"),
             unit_price_discount=D("0.0000"), line_total=D("1.000000")),
        dict(sales_order_id=3, sales_order_detail_id=30, order_qty=1, unit_price=D("1.0000"),
             unit_price_discount=D("0.0000"), line_total=D("1.000000")),
        dict(sales_order_id=4, sales_order_detail_id=40, order_qty=1, unit_price=D("1.0000"),
             unit_price_discount=D("0.0000"), line_total=D("1.000000")),
        dict(sales_order_id=5, sales_order_detail_id=50, order_qty=1, unit_price=D("1.0000"),
             unit_price_discount=D("0.0000"), line_total=D("1.000000")),
        dict(sales_order_id=99, sales_order_detail_id=990, order_qty=1, unit_price=D("1.0000"),
             unit_price_discount=D("0.0000"), line_total=D("1.000000")),
    ])
    fact = facts.fact_sales(headers, lines)
    by_line = {(r["sales_order_id"], r["line_item"]): r for r in fact.collect()}
    assert set(by_line) == {(1, 1), (1, 2), (3, 1), (4, 1), (5, 1)}
    assert by_line[(1, 1)]["sub_total"] == D("25.5128") and by_line[(1, 2)]["sub_total"] == D("20.0000")
    assert by_line[(1, 1)]["days_to_ship"] == 3 and by_line[(1, 1)]["sales_person_id"] == 7
    assert by_line[(3, 1)]["days_to_ship"] is None and by_line[(3, 1)]["sales_person_id"] == -99
    summary = {r["sales_order_id"]: r for r in facts.fact_sales_summary(fact).collect()}
    assert summary[1]["total_amount"] == D("45.5128") and summary[1]["line_item_cnt"] == 2
    assert set(summary) == {1, 3, 4, 5}
    report = reports.sales_by_order(
        fact, calendar.dim_calendar(spark), dimensions.dim_channel(headers),
        dimensions.dim_sales_territory(spark.createDataFrame(
            [(1, "T", "US", "G", dt.datetime(2011, 1, 1))], _schema("sales_territory"))),
    ).collect()
    assert [r["sales_order_id"] for r in report] == [1, 3]
    assert report[0]["total_sales"] == D("45.512750") and report[0]["line_item_cnt"] == 2
    matched = {r["sales_order_id"]: r for r in facts.fact_sales(headers, lines, match_day=True).collect()}
    assert matched[2]["days_to_ship"] == 1
    four_years = {r["sales_order_id"] for r in facts.fact_sales(headers, lines, years=4).collect()}
    assert 3 not in four_years and 1 in four_years
    channels = {r["online_order_flag"]: r["channel"] for r in dimensions.dim_channel(headers).collect()}
    assert channels == {True: "Online", None: "Online"}


def test_customer_naming(spark):
    person = spark.createDataFrame([
        (1, "IN", "Ana", "Diaz"), (2, "SC", "Bo", "Li"), (3, "IN", "Cy", None),
    ], "entity_id bigint, person_type string, first_name string, last_name string")
    store = spark.createDataFrame([(50, "Acme")], "entity_id bigint, name string")
    customer = spark.createDataFrame([
        (101, 1, None), (102, 2, 50), (103, None, 50), (104, 1, 99), (105, 3, None), (106, None, None),
    ], "customer_id bigint, person_id bigint, store_id bigint")
    strict = {r["customer_id"]: tuple(r)[1:] for r in dimensions.dim_customer(customer, person, store).collect()}
    loose = {r["customer_id"]: r["sold_to_name"]
             for r in dimensions.dim_customer(customer, person, store, skip_null_names=True).collect()}
    assert strict == {
        101: ("IN", 1, "Ana Diaz", 0), 102: ("SC", 50, "Acme", 1), 103: ("NA", 50, "Acme", 1),
        104: ("IN", 1, "Ana Diaz", 0), 105: ("IN", 3, None, 0), 106: ("NA", None, None, 0),
    }
    assert loose == {101: "Ana Diaz", 102: "Acme", 103: "Acme", 104: "Ana Diaz", 105: "Cy", 106: ""}


def test_product_and_territory_dimensions(spark):
    product = spark.createDataFrame(
        [(1, "P1", "N1", 10), (2, "P2", "N2", None), (3, "P3", "N3", 99)],
        "product_id bigint, name string, product_number string, subcategory_id int")
    sub = spark.createDataFrame([(10, 2, "S")], "subcategory_id int, category_id int, name string")
    cat = spark.createDataFrame([(1, "C1"), (2, "C2")], "category_id int, name string")
    kept = dimensions.dim_product(product, sub, cat).collect()
    assert [(r["product_key"], r["category_id"], r["orphan_flag"]) for r in kept] == [(1, 2, "N")]
    flags = {r["product_key"]: r["orphan_flag"]
             for r in dimensions.dim_product(product, sub, cat, keep_orphans=True).collect()}
    assert flags == {1: "N", 2: "Y", 3: "N"}
    territory = spark.createDataFrame([(1, "A", "GB", "E"), (2, "B", "ZZ", "E")],
                                      "territory_id int, name string, country_code string, sales_group string")
    default = {r["country_code"]: r["sales_country"] for r in dimensions.dim_sales_territory(territory).collect()}
    main = {r["country_code"]: r["sales_country"] for r in dimensions.dim_sales_territory_main(territory).collect()}
    assert default == {"GB": "Great Britain", "ZZ": "Error"}
    assert main == {"GB": "United Kindom", "ZZ": None}


def test_listing_pairs_product_id_with_category_id(spark):
    product = spark.createDataFrame(
        [(1, "P", "N", None, D("1.0000"), 10, None, None, None)],
        "product_id bigint, name string, product_number string, color string, list_price decimal(19,4), "
        "subcategory_id int, sell_start_date timestamp_ntz, sell_end_date timestamp_ntz, "
        "modified_date timestamp_ntz")
    sub = spark.createDataFrame([(10, 2, "S")], "subcategory_id int, category_id int, name string")
    cat = spark.createDataFrame([(1, "C1"), (2, "C2")], "category_id int, name string")
    by_id = reports.product_category_listing(product, cat).first()
    by_sub = reports.product_category_listing_by_category(product, sub, cat).first()
    assert (by_id["category_key"], by_id["category_name"]) == (1, "C1")
    assert (by_sub["category_key"], by_sub["category_name"]) == (2, "C2")


def test_sales_person_dimension_has_one_unknown_member(spark):
    sp = spark.createDataFrame([(7,), (8,), (-99,)], "entity_id bigint")
    person = spark.createDataFrame([(7, "SP", "Al", "Bo"), (-99, "SP", "X", "Y")],
                                   "entity_id bigint, person_type string, first_name string, last_name string")
    rows = {r["sales_person_id"]: tuple(r)[1:] for r in dimensions.dim_sales_person(sp, person).collect()}
    assert rows == {7: ("Al Bo", "SP"), -99: ("No SalesPerson", "NS")}


def test_tables_load_from_a_url_in_both_layouts(spark, tmp_path):
    from martforge.sources import read_table

    for path in ("product.parquet", "person"):
        spark.range(3).write.parquet(str(tmp_path / path))
    folder = f"file://{tmp_path}"
    assert read_table(spark, folder, "product").count() == read_table(spark, folder, "person").count() == 3
