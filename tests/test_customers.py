"""Hand-worked cases for restated months, customer reports and offers. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.operators import analytics, customers, restatement
from tests.test_rules import header_rows, line_rows

D = Decimal
SUMMARY = "customer_id long, sales_order_id long, date_key int, amount string"


def summary(spark, rows):
    df = spark.createDataFrame(rows, SUMMARY)
    return df.withColumn("total_amount", F.col("amount").cast("decimal(29,4)")).drop("amount")


def test_months_are_cut_at_their_own_close(spark):
    t = dt.datetime
    header = header_rows(spark, [
        # Order 1 moves from January to February by a revision after January's close.
        dict(sales_order_id=1, revision_number=1, order_date=t(2013, 1, 5), modified_date=t(2013, 1, 5)),
        dict(sales_order_id=1, revision_number=1, order_date=t(2013, 1, 5), modified_date=t(2013, 1, 5)),
        dict(sales_order_id=1, revision_number=2, order_date=t(2013, 2, 5), modified_date=t(2013, 2, 5)),
        # Order 2 arrives at the very moment of the close, so too late for it.
        dict(sales_order_id=2, revision_number=1, order_date=t(2013, 1, 9), modified_date=t(2013, 2, 1)),
        # Order 3 stays; its line is revised within the month and again later.
        dict(sales_order_id=3, revision_number=1, order_date=t(2013, 1, 9), modified_date=t(2013, 1, 9)),
    ])
    line = lambda order, number, price, day: dict(
        sales_order_id=order, sales_order_detail_id=number, order_qty=1, unit_price=D(price), unit_price_discount=D(0),
        modified_date=day,
    )
    detail = line_rows(spark, [
        line(1, 10, 5, t(2013, 1, 5)), line(2, 20, 7, t(2013, 1, 9)),
        line(3, 30, 1, t(2013, 1, 9)), line(3, 30, 2, t(2013, 1, 20)), line(3, 30, 4, t(2013, 3, 1)),
        line(3, 30, 4, t(2013, 3, 1)),
    ])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in restatement.month_close_restatement(header, detail).collect()}
    assert got == {(2013, 1): (2, 2, D(7), D(11), D(4)), (2013, 2): (1, 1, D(5), D(5), D(0))}


def test_equal_spenders_share_rank_and_share(spark):
    rows = [(1, "50"), (2, "20"), (3, "20"), (4, "10"), (5, "0")]
    history = spark.createDataFrame(rows, "customer_id long, spend string")
    history = history.select("customer_id", F.col("spend").cast("decimal(29,4)").alias("net_spend"))
    got = {r[0]: r[2:] for r in customers.customer_sales_concentration(history).collect()}
    assert got == {1: (1, 0.5), 2: (2, 0.9), 3: (2, 0.9), 4: (4, 1.0), 5: (5, 1.0)}
    nobody = customers.customer_sales_concentration(history.where("customer_id = 5")).first()
    assert (nobody.spend_rank, nobody.cumulative_share) == (1, None)
    assert customers.customer_sales_concentration(history.where("false")).count() == 0


def test_cohorts_follow_their_first_month(spark):
    orders = summary(spark, [
        (1, 1, 20130131, "5"), (1, 2, 20130131, None), (1, 3, 20140101, "2"), (2, 4, 20130101, None), (3, 5, 20130301, "1"),
    ])
    got = [tuple(r) for r in customers.customer_cohort_retention(orders).orderBy("cohort_month", "months_since").collect()]
    january, march = dt.date(2013, 1, 1), dt.date(2013, 3, 1)
    assert got == [(january, 0, 2, 2, D(5), 1.0), (january, 12, 2, 1, D(2), 0.5), (march, 0, 1, 1, D(1), 1.0)]


def test_cohort_laws(spark, sources_dir):
    got = jobs.customer_cohort_retention(spark, sources_dir).collect()
    assert {r.retention for r in got if r.months_since == 0} == {1.0}
    total = jobs.fact_sales_summary(spark, sources_dir).agg(F.sum("total_amount")).first()[0]
    assert sum(r.net_sales for r in got) == total


def test_offer_window(spark):
    fact = spark.createDataFrame(
        [(1, 7, 20130101, "10"), (2, 7, 20130102, "20"), (2, 7, 20130103, None), (1, 8, 20130101, "99")],
        "special_offer_id int, product_id long, date_key int, amount string",
    ).withColumn("sub_total", F.col("amount").cast("decimal(19,4)"))
    day = lambda d: dt.datetime(2013, 1, d)
    offers = spark.createDataFrame(
        [(2, "two days", day(2), day(3)), (3, "unused", day(1), dt.datetime(2030, 1, 1)), (4, "over", dt.datetime(1999, 1, 1), dt.datetime(2000, 1, 1))],
        "special_offer_id int, description string, start_date timestamp_ntz, end_date timestamp_ntz",
    )
    got = {r[0]: tuple(r)[2:] for r in analytics.offer_uplift(fact, offers).collect()}
    assert got[2] == (1, 2, 2555, 2, 1, D(20), D(10), pytest.approx(10 / (10 / 2555)))
    # 2011 and 2012 lie before the third offer's window.
    assert got[3] == (0, 1826, 731, 0, 0, D(0), D(0), None) and got[4][1:3] == (0, 2557)


def test_expected_spend_beats_the_mean(spark, sources_dir):
    tested = [r for r in jobs.customer_lifetime_value(spark, sources_dir).collect() if r.backtest_actual is not None]
    actual = [float(r.backtest_actual) for r in tested]
    mean = sum(actual) / len(actual)
    assert len(tested) > 1000
    error = sum((r.backtest_expected - a) ** 2 for r, a in zip(tested, actual))
    assert error < 0.6 * sum((mean - a) ** 2 for a in actual)
