"""Histories, erasure, recommendations and change logs on small rows. All people and orders are made up."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martforge.operators import change_log, recommendations
from martforge.plans import build, history
from martforge.sources import read_sources
from tests.test_rules import header_rows, line_rows

CUSTOMER = "customer_id long, person_type string, sold_to_id long, sold_to_name string, store_flag int"


def test_history_keeps_past_versions(spark, tmp_path):
    path = str(tmp_path / "history")
    day = lambda year: dt.date(year, 1, 1)
    load = lambda year, *rows: history.add_load(spark.createDataFrame(rows, CUSTOMER), path, day(year))
    versions = lambda: sorted(tuple(r) for r in history.customer_history(spark, path).collect())
    load(2011, (1, "IN", 5, "Ann Lee", 0), (2, None, None, None, 0))
    load(2012, (1, "IN", 5, "Ann Lee", 0), (2, None, None, None, 0))
    load(2013, (1, "IN", 5, "Ann  Lee", 0), (3, "SC", 9, "Shop", 1))
    load(2014, (1, "IN", 5, "Ann Lee", 0), (2, None, None, None, 0), (3, "SC", 9, "Shop", 1))
    expected = [
        (1, 1, "IN", 5, "Ann Lee", 0, day(2011), day(2013), False),
        (1, 2, "IN", 5, "Ann  Lee", 0, day(2013), day(2014), False),
        (1, 3, "IN", 5, "Ann Lee", 0, day(2014), None, True),
        (2, 1, None, None, None, 0, day(2011), None, True),
        (3, 1, "SC", 9, "Shop", 1, day(2013), None, True),
    ]
    assert versions() == expected
    load(2014, (1, "IN", 5, "Ann Lee", 0), (2, None, None, None, 0), (3, "SC", 9, "Shop", 1))
    assert versions() == expected
    with pytest.raises(ValueError):
        load(2012, (1, "IN", 5, "Ann Lee", 0))


def test_erased_people_stay_erased(spark, odd_dir, tmp_path):
    target = str(tmp_path / "mart")
    sources = read_sources(spark, odd_dir)
    named = sources["person"].where("first_name IS NOT NULL AND last_name IS NOT NULL")
    buyers = sources["sales_customer"].where("store_id IS NULL").select(F.col("person_id").alias("entity_id"))
    chosen = [r[0] for r in named.join(buyers, "entity_id", "left_semi").select("entity_id").distinct().limit(3).collect()]
    seller = named.join(sources["sales_person"], "entity_id", "left_semi").select("entity_id").first()
    chosen += [seller[0]] if seller else []
    assert chosen
    # A name and a comment that occur nowhere else, so that the stored files can be searched for them.
    mine = F.col("entity_id").isin(chosen)
    sources["person"] = sources["person"].withColumn("last_name", F.when(mine, "Erasable").otherwise(F.col("last_name")))
    customers = sources["sales_customer"].where(F.col("person_id").isin(chosen)).select("customer_id").distinct()
    theirs = F.col("customer_id").isin([r[0] for r in customers.collect()])
    header = sources["sales_order_header"]
    sources["sales_order_header"] = header.withColumn("comment", F.when(theirs, "Call Erasable").otherwise(F.col("comment")))

    def holding() -> dict[str, int]:
        """Rows with the name, per folder of Parquet files."""
        found = {}
        for folder in sorted({file.parent for file in Path(target).rglob("*.parquet")}):
            stored = spark.read.parquet(str(folder))
            count = stored.where(F.to_json(F.struct("*")).contains("Erasable")).count()
            found |= {folder.name: count} if count else {}
        return found

    plain = {r.dataset: r.row_count for r in build.build_mart(spark, sources, target).collect()}
    before = holding()
    assert {"stg_person", "dim_customer"} <= set(before)
    requests = spark.createDataFrame([(i,) for i in [*chosen, None, chosen[0]]], "person_id long")
    first = {r.dataset: (r.row_count, r.erased_rows) for r in build.erase_people(spark, sources, target, requests).collect()}
    assert first == {name: (rows, before.get(name, 0)) for name, rows in plain.items()}
    assert holding() == {}
    build.build_mart(spark, sources, target)
    assert holding() == {}


def test_recommendations_by_hand(spark):
    bought = [(1, 10), (1, 10), (1, 11), (2, 10), (2, 12), (3, 10), (3, 13), (4, 99), (5, 10)]
    fact = spark.createDataFrame(bought, "customer_id long, product_id long")
    ended = {13: dt.datetime(2017, 12, 31), 12: dt.datetime(2018, 1, 1)}
    product = spark.createDataFrame(
        [(p, ended.get(p)) for p in (10, 11, 12, 13, 14)], "product_id long, sell_end_date timestamp_ntz"
    )
    got = sorted(tuple(r) for r in recommendations.recommend_products(fact, product, dt.date(2018, 1, 1)).collect())
    # Product 10 has four buyers, each other one a single buyer: similarity 1 / sqrt(4).
    assert got == [(1, 1, 12, 0.5), (2, 1, 11, 0.5), (3, 1, 11, 0.5), (3, 2, 12, 0.5), (5, 1, 11, 0.5), (5, 2, 12, 0.5)]
    best = recommendations.recommend_products(fact, product, dt.date(2018, 1, 1), count=1).where("customer_id = 5")
    assert [r.product_id for r in best.collect()] == [11]
    assert recommendations.recommend_products(fact.where("false"), product, dt.date(2018, 1, 1)).count() == 0


def test_changes_are_listed_by_field(spark):
    t = dt.datetime
    order = dict(sales_order_id=1, order_date=t(2013, 1, 5))
    header = header_rows(spark, [
        dict(order, revision_number=1, comment="a"), dict(order, revision_number=1, comment="a"),
        dict(order, revision_number=4, comment="a ", online_order_flag=None, modified_date=t(2013, 2, 1)),
        dict(order, revision_number=5, comment="a ", online_order_flag=None, modified_date=t(2013, 3, 1)),
        dict(order, revision_number=6, online_order_flag=None, order_date=t(2013, 1, 5, 1, 2, 3, 40), modified_date=t(2013, 4, 1)),
    ])
    got = sorted(tuple(r)[1:] for r in change_log.order_change_log(header, line_rows(spark, [])).collect())
    assert got == [
        (1, 2, "comment", t(2013, 2, 1), "a", "a "),
        (1, 2, "online_order_flag", t(2013, 2, 1), "true", None),
        (1, 4, "comment", t(2013, 4, 1), "a ", None),
        (1, 4, "order_date", t(2013, 4, 1), "2013-01-05 00:00:00.000000", "2013-01-05 01:02:03.000040"),
    ]


def test_recommendations_do_not_depend_on_how_they_are_dealt(spark, monkeypatch):
    rows = [(c, 10 + (c * c + i * (c % 3 + 1)) % 9) for c in range(20) for i in range(3)]
    fact = spark.createDataFrame(rows, "customer_id long, product_id long")
    product = spark.createDataFrame([(p, None) for p in range(10, 20)], "product_id long, sell_end_date timestamp_ntz")
    recommended = lambda: sorted(map(tuple, recommendations.recommend_products(fact, product, dt.date(2018, 1, 1), 3).collect()))
    together = recommended()
    for name, size in {"GROUP_PURCHASES": 10, "BLOCK_CANDIDATES": 2, "SCORED_CUSTOMERS": 1}.items():
        monkeypatch.setattr(recommendations, name, size)
    assert len(together) > 20 and recommended() == together
