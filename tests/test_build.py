"""Mart builds: counts, reruns, key checks, column checks and resumption."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge.plans import build
from martforge.plans.storage import is_complete, path_exists, read_dataset
from martforge.sources import SourceContractError, read_sources


@pytest.fixture(scope="module")
def sources(spark, sources_dir):
    return read_sources(spark, sources_dir)


def _counts(df):
    return {r["dataset"]: (r["layer"], r["row_count"]) for r in df.collect()}


def test_build_counts_match_reference_and_rerun_is_identical(spark, sources, duck, tmp_path):
    from martforge.plans.build_sql import BUILD_MART_ROW_COUNTS

    target = str(tmp_path / "mart")
    first = _counts(build.build_mart(spark, sources, target))
    expected = {d: (layer, n) for d, layer, n in duck.execute(BUILD_MART_ROW_COUNTS).fetchall()}
    assert first == expected
    fact_before = read_dataset(spark, f"{target}/fact_sales")
    snapshot = sorted(fact_before.collect())
    second = _counts(build.build_mart(spark, sources, target))
    assert second == first
    assert sorted(read_dataset(spark, f"{target}/fact_sales").collect()) == snapshot
    people = read_dataset(spark, f"{target}/dim_sales_person")
    assert people.where(F.col("sales_person_id") == -99).count() == 1


def test_staged_copies_keep_every_row_and_column(spark, sources, tmp_path):
    target = str(tmp_path / "stage")
    rows = {r["table_name"]: r for r in build.stage_source_snapshots(spark, sources, target).collect()}
    assert set(rows) == set(sources)
    for table, df in sources.items():
        assert rows[table]["source_rows"] == rows[table]["staged_rows"] == df.count()
        staged = read_dataset(spark, f"{target}/stg_{table}")
        assert staged.columns == df.columns
    header = sources["sales_order_header"]
    staged_header = read_dataset(spark, f"{target}/stg_sales_order_header")
    assert staged_header.exceptAll(header).count() == 0 and header.exceptAll(staged_header).count() == 0


def test_repeated_product_key_fails_before_writing(spark, sources, tmp_path):
    # A subcategory row repeated on purpose, so products under it get two rows.
    doubled = dict(sources)
    doubled["product_subcategory"] = sources["product_subcategory"].unionByName(
        sources["product_subcategory"].limit(1)
    )
    target = str(tmp_path / "dup")
    with pytest.raises(build.DuplicateKeyError):
        build.build_mart(spark, doubled, target)
    assert is_complete(spark, f"{target}/dim_calendar")
    assert not path_exists(spark, f"{target}/dim_product")


def test_missing_column_stops_before_any_write(spark, sources, tmp_path):
    broken = dict(sources)
    broken["sales_order_header"] = sources["sales_order_header"].drop("order_date")
    target = str(tmp_path / "bad")
    with pytest.raises(SourceContractError):
        build.build_mart(spark, broken, target)
    assert not path_exists(spark, target)


def test_resume_after_interruption_equals_clean_build(spark, sources, tmp_path):
    clean = str(tmp_path / "clean")
    clean_counts = _counts(build.build_mart(spark, sources, clean))
    target = str(tmp_path / "resumed")

    def stop(name):
        if name == "dim_channel":
            raise build.BuildInterrupted(name)

    with pytest.raises(build.BuildInterrupted):
        build.build_mart(spark, sources, target, on_written=stop)
    assert not path_exists(spark, f"{target}/fact_sales")
    assert _counts(build.resume_mart_build(spark, sources, target)) == clean_counts
    for name in ("fact_sales", "fact_sales_summary", "dim_customer"):
        a = read_dataset(spark, f"{clean}/{name}")
        b = read_dataset(spark, f"{target}/{name}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resume_keeps_nothing_of_an_earlier_build(spark, sources, tmp_path):
    target = str(tmp_path / "rebuilt")
    build.build_mart(spark, sources, target)
    changed = {**sources, "sales_customer": sources["sales_customer"].where("customer_id % 2 = 0"),
               "sales_order_header": sources["sales_order_header"].where("sales_order_id % 2 = 0")}

    def stop(name):
        if name == "dim_calendar":
            raise build.BuildInterrupted(name)

    with pytest.raises(build.BuildInterrupted):
        build.build_mart(spark, changed, target, on_written=stop)
    resumed = _counts(build.resume_mart_build(spark, changed, target))
    assert resumed == _counts(build.build_mart(spark, changed, str(tmp_path / "clean")))


def test_reconcile_checks_pass_on_a_correct_build(spark, sources, tmp_path):
    target = str(tmp_path / "mart")
    build.build_mart(spark, sources, target)
    checks = build.reconcile_row_counts(spark, sources, target).collect()
    assert len(checks) == 18
    assert all(r["ok"] for r in checks), [r for r in checks if not r["ok"]]


def test_main_variant_uses_its_own_rules(spark, sources, duck, tmp_path):
    from martforge.plans.build_sql import BUILD_MART_MAIN_VARIANT_ROW_COUNTS

    target = str(tmp_path / "main")
    counts = _counts(build.build_mart_main_variant(spark, sources, target))
    expected = {d: (layer, n) for d, layer, n in duck.execute(BUILD_MART_MAIN_VARIANT_ROW_COUNTS).fetchall()}
    assert counts == expected
    territory = read_dataset(spark, f"{target}/dim_sales_territory")
    labels = {r["country_code"]: r["sales_country"] for r in territory.collect()}
    assert labels["GB"] == "United Kindom" and labels["nl"] is None


def test_published_views_read_the_built_datasets(spark, sources, tmp_path):
    target = str(tmp_path / "mart")
    build.build_mart(spark, sources, target)
    names = build.publish_views(spark, target)
    assert set(names) == set(build.DIMENSIONS + build.FACTS)
    total = spark.sql("SELECT count(*) AS n FROM fact_sales_summary").first()["n"]
    assert total == read_dataset(spark, f"{target}/fact_sales_summary").count()


def test_line_numbers_do_not_depend_on_input_partitioning(spark, sources):
    from martforge.operators import facts

    header, detail = sources["sales_order_header"], sources["sales_order_detail"]
    a = facts.fact_sales(header, detail)
    b = facts.fact_sales(header.repartition(5, "customer_id"), detail.repartition(13).sortWithinPartitions("line_total"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_column_contract_accepts_wider_types_and_flags_wrong_ones(spark, sources):
    from martforge.sources import column_violations

    changed = dict(sources)
    header = sources["sales_order_header"]
    changed["sales_order_header"] = header.withColumn("territory_id", F.col("territory_id").cast("bigint"))
    detail = sources["sales_order_detail"]
    changed["sales_order_detail"] = (
        detail.withColumn("unit_price", F.col("unit_price").cast("decimal(28,6)"))
        .withColumn("order_qty", F.col("order_qty").cast("string"))
        .withColumnRenamed("line_total", "LINE_TOTAL")
    )
    changed["ship_method"] = sources["ship_method"].drop("ship_rate")
    problems = {(t, c): (p, f) for t, c, p, f in column_violations(changed)}
    assert problems == {
        ("sales_order_detail", "order_qty"): ("type", "string"),
        ("ship_method", "ship_rate"): ("missing", None),
    }


def test_restaging_replaces_instead_of_appending(spark, sources, tmp_path):
    target = str(tmp_path / "stage")
    first = sorted(tuple(r) for r in build.stage_source_snapshots(spark, sources, target).collect())
    second = sorted(tuple(r) for r in build.stage_source_snapshots(spark, sources, target).collect())
    assert first == second
    assert all(src == staged for _, src, staged in second)
