"""Building the mart: staging snapshots, calendar, dimensions, facts, counts.

A build is a fixed sequence of dataset writes under one target folder:

    target/stg_<table>        full copy of each source table (repeats included)
    target/dim_calendar       generated calendar
    target/dim_<name>         dimensions, computed from the staged copies
    target/fact_sales         line fact, from the staged header and line copies
    target/fact_sales_summary order summary, from the written fact
    target/build_id           id of the latest build
    target/written/<id>/      which datasets that build has written
    target/erased_people      people whose personal data no build may store (see erasure)

Every dataset is replaced as a whole (see storage), so a rerun with the same
inputs leaves identical contents. Source columns are checked before the first
write, and the product dimension's key before it is written. Downstream
datasets read the written upstream ones, which cuts lineage and lets a resumed
build start from whatever already committed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.operators import dimensions as dims
from martforge.operators import facts
from martforge.operators.calendar import DEFAULT_START, dim_calendar
from martforge.operators.redaction import erased_row_counts
from martforge.operators.versions import current_order_headers, current_order_lines
from martforge.plans.erasure import erased_people, permitted_sources, request_erasure
from martforge.plans.storage import count_rows, is_complete, read_dataset, write_dataset, write_text
from martforge.sources import SOURCE_TABLES, STAGED_SUBSETS, require_source_columns

COUNT_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType(), False),
    T.StructField("layer", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])

DIMENSIONS = (
    "dim_calendar", "dim_product", "dim_channel", "dim_sales_territory", "dim_customer",
    "dim_sales_person", "dim_special_offer", "dim_ship_method",
)
FACTS = ("fact_sales", "fact_sales_summary")


@dataclass(frozen=True)
class MartRules:
    """The rule set of a build."""

    start: dt.date = DEFAULT_START
    years: int = 7
    subtotal: str = "net"
    money_line_total: bool = False
    country_labels: Mapping[str, str] = field(default_factory=lambda: dict(dims.COUNTRY_LABELS))
    unmapped_country: str | None = "Error"
    skip_null_names: bool = False


# The default rules, and the alternative rule set: four-year calendar, subtotal
# adding the discount, line total rounded to money, other country labels and
# null-skipping customer names.
DEFAULT_RULES = MartRules()
MAIN_RULES = MartRules(
    years=4,
    subtotal="uplift",
    money_line_total=True,
    country_labels=dict(dims.COUNTRY_LABELS_MAIN),
    unmapped_country=None,
    skip_null_names=True,
)


class DuplicateKeyError(ValueError):
    """Raised when a dimension's key repeats; nothing is written for it."""


class BuildInterrupted(RuntimeError):
    """Raised by a progress callback to stop a build between datasets."""


def staged_name(table: str) -> str:
    return f"stg_{table}"


def require_unique(df: DataFrame, key: str, name: str) -> None:
    """Fail when any key value occurs more than once (checked with an aggregate)."""
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    sample = repeated.limit(5).collect()
    if sample:
        values = ", ".join(str(r[key]) for r in sample)
        raise DuplicateKeyError(f"{name}: key {key} repeats (e.g. {values}); nothing written")


def store_unique(df: DataFrame, key: str, path: str) -> DataFrame:
    """Check that key is unique, then store df at path and return the stored table.

    Nothing is written when the key repeats.
    """
    require_unique(df, key, path.rstrip("/").rsplit("/", 1)[-1])
    write_dataset(df, path)
    return read_dataset(df.sparkSession, path)


class MartBuild:
    """One build of the mart into a target folder."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, DataFrame],
        target: str,
        rules: MartRules = DEFAULT_RULES,
        skip_complete: bool = False,
        on_written: Callable[[str], None] | None = None,
        parallelism: int = 4,
    ) -> None:
        self.spark = spark
        self.parallelism = parallelism
        self.sources = sources
        self.target = target.rstrip("/")
        self.rules = rules
        self.skip_complete = skip_complete
        self.on_written = on_written
        self.layers: dict[str, str] = {}
        self.build_id: str | None = None

    def _begin(self) -> None:
        """Take a new build id, or that of the interrupted build that is resumed."""
        current = self.path("build_id")
        if self.skip_complete and is_complete(self.spark, current):
            self.build_id = self.spark.read.text(current).first()[0]
            return
        self.build_id = uuid.uuid4().hex
        write_text(self.spark, self.build_id, current)

    def _marker(self, name: str) -> str:
        return self.path(f"written/{self.build_id}/{name}")

    def path(self, name: str) -> str:
        return f"{self.target}/{name}"

    def read(self, name: str) -> DataFrame:
        return read_dataset(self.spark, self.path(name))

    def _publish(self, name: str, layer: str, make: Callable[[], DataFrame], check=None) -> None:
        self.layers[name] = layer
        if self.skip_complete and is_complete(self.spark, self._marker(name)):
            return
        df = make()
        if check is not None:
            check(df)
        write_dataset(df, self.path(name))
        if self.build_id is not None:
            write_text(self.spark, name, self._marker(name))
        if self.on_written is not None:
            self.on_written(name)

    def _publish_many(self, specs: list[tuple]) -> None:
        """Publish independent datasets as concurrent Spark jobs (they share the
        cluster's task slots; small writes no longer wait on each other)."""
        for name, layer, *_ in specs:
            self.layers[name] = layer
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            for done in [pool.submit(self._publish, *spec) for spec in specs]:
                done.result()

    def stage(self) -> None:
        sources = permitted_sources(self.spark, self.sources, self.target)
        self._publish_many([(staged_name(t), "staging", lambda t=t: sources[t]) for t in SOURCE_TABLES])

    def calendar(self) -> None:
        r = self.rules
        self._publish(
            "dim_calendar",
            "dimension",
            lambda: dim_calendar(self.spark, r.start, r.years).coalesce(1).sortWithinPartitions("date"),
        )

    def dimensions(self) -> None:
        r = self.rules

        def stg(table: str) -> DataFrame:
            return self.read(staged_name(table))

        self._publish_many([
            (
                "dim_product",
                "dimension",
                lambda: dims.dim_product(stg("product"), stg("product_subcategory"), stg("product_category")),
                lambda df: require_unique(df, "product_key", "dim_product"),
            ),
            ("dim_channel", "dimension", lambda: dims.dim_channel(stg("sales_order_header"))),
            (
                "dim_sales_territory",
                "dimension",
                lambda: dims.dim_sales_territory(stg("sales_territory"), r.country_labels, r.unmapped_country),
            ),
            (
                "dim_customer",
                "dimension",
                lambda: dims.dim_customer(stg("sales_customer"), stg("person"), stg("retail_store"),
                                          r.skip_null_names),
            ),
            ("dim_sales_person", "dimension", lambda: dims.dim_sales_person(stg("sales_person"), stg("person"))),
            ("dim_special_offer", "dimension", lambda: dims.dim_special_offer(stg("special_offer"))),
            ("dim_ship_method", "dimension", lambda: dims.dim_ship_method(stg("ship_method"))),
        ])

    def facts(self) -> None:
        r = self.rules
        self._publish(
            "fact_sales",
            "fact",
            lambda: facts.fact_sales(
                self.read(staged_name("sales_order_header")),
                self.read(staged_name("sales_order_detail")),
                start=r.start,
                years=r.years,
                subtotal=r.subtotal,
                money_line_total=r.money_line_total,
            ),
        )
        self._publish(
            "fact_sales_summary", "fact", lambda: facts.fact_sales_summary(self.read("fact_sales"))
        )

    def row_counts(self) -> DataFrame:
        names = list(self.layers)
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            counts = list(pool.map(lambda n: count_rows(self.spark, self.path(n)), names))
        rows = [(n, self.layers[n], c) for n, c in zip(names, counts)]
        return self.spark.createDataFrame(rows, COUNT_SCHEMA)

    def run(self) -> DataFrame:
        require_source_columns(self.sources)
        self._begin()
        self.stage()
        self.calendar()
        self.dimensions()
        self.facts()
        return self.row_counts()


def publish_views(spark: SparkSession, target: str, names: tuple[str, ...] = DIMENSIONS + FACTS) -> list[str]:
    """Register each committed mart dataset under target as a temporary view of
    the same name, replacing any earlier view; returns the names registered."""
    published = []
    for name in names:
        path = f"{target.rstrip('/')}/{name}"
        if is_complete(spark, path):
            spark.read.parquet(path).createOrReplaceTempView(name)
            published.append(name)
    return published


def build_mart(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    target: str,
    rules: MartRules = DEFAULT_RULES,
    on_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Rebuild the whole mart under target; returns (dataset, layer, row_count)."""
    return MartBuild(spark, sources, target, rules, on_written=on_written).run()


def build_mart_main_variant(
    spark: SparkSession, sources: Mapping[str, DataFrame], target: str
) -> DataFrame:
    """Rebuild the mart under the alternative rule set (use a target of its own)."""
    return MartBuild(spark, sources, target, MAIN_RULES).run()


def erase_people(spark: SparkSession, sources: Mapping[str, DataFrame], target: str, people: DataFrame) -> DataFrame:
    """Erase the people with these person_id values from the mart at target; one row per dataset.

    Their ids are stored first. The build that follows replaces every file of the mart, older
    ones included, and it and all later builds leave out their names and the comments on their
    orders. erased_rows counts the rows that lack a value because of the list; a rerun gives the
    same counts.
    """
    request_erasure(people, target)
    counts = build_mart(spark, sources, target).select("dataset", "row_count")
    erased = erased_row_counts(sources, erased_people(spark, target))
    return counts.join(erased, "dataset", "left").withColumn("erased_rows", F.coalesce("erased_rows", F.lit(0)))


def resume_mart_build(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    target: str,
    rules: MartRules = DEFAULT_RULES,
) -> DataFrame:
    """Finish a build that stopped part-way: datasets that this build has written are
    kept, every other one is (re)written, also if an earlier build left it complete."""
    return MartBuild(spark, sources, target, rules, skip_complete=True).run()


def stage_source_snapshots(spark: SparkSession, sources: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Replace the staged copy of every source table; report source and staged rows."""
    build = MartBuild(spark, sources, target)
    build.stage()
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("source_rows", T.LongType(), False),
        T.StructField("staged_rows", T.LongType(), False),
    ])
    def counts(t: str) -> tuple[str, int, int]:
        return t, sources[t].count(), count_rows(spark, build.path(staged_name(t)))

    with ThreadPoolExecutor(max_workers=build.parallelism) as pool:
        rows = list(pool.map(counts, SOURCE_TABLES))
    return spark.createDataFrame(rows, schema)


def stage_column_subsets(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    target: str,
    subsets: Mapping[str, list[str]] = STAGED_SUBSETS,
) -> DataFrame:
    """Replace the staged copies that hold only some columns; report how well each column is filled.

    The counts are taken while a copy is written, so each source is read once.
    """
    rows = []
    sources = permitted_sources(spark, sources, target)
    for table, columns in subsets.items():
        written = Observation(f"{table}-{uuid.uuid4().hex}")
        filled = [F.count(F.col(c)).alias(f"filled_{c}") for c in columns]
        observed = sources[table].select(*columns).observe(written, F.count(F.lit(1)).alias("staged_rows"), *filled)
        write_dataset(observed, f"{target.rstrip('/')}/{staged_name(table)}")
        counts = written.get
        rows += [(table, c, counts["staged_rows"], counts[f"filled_{c}"]) for c in columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, staged_rows bigint, filled_rows bigint")


RECONCILE_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType(), False),
    T.StructField("expected", T.LongType(), False),
    T.StructField("actual", T.LongType(), False),
    T.StructField("ok", T.BooleanType(), False),
])


def reconcile_row_counts(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    target: str,
    rules: MartRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare row counts of sources, staged copies and mart datasets.

    Expectations are computed from the sources independently of the mart code
    paths where possible (semi-joins and counts), so a build that loses or
    repeats rows shows up as a failed check.
    """
    build = MartBuild(spark, sources, target, rules)

    def mart(name: str):
        return lambda: count_rows(spark, build.path(name))

    def source(table: str):
        return lambda: sources[table].count()

    def fact_lines() -> int:
        orders = current_order_headers(sources["sales_order_header"]).where(
            facts.calendar_match(F.col("order_date"), rules.start, rules.years)
        )
        lines = current_order_lines(sources["sales_order_detail"])
        return lines.join(orders.select("sales_order_id"), "sales_order_id", "left_semi").count()

    def fact_orders() -> int:
        return build.read("fact_sales").select("sales_order_id").distinct().count()

    def products() -> int:
        sub = sources["product_subcategory"].join(
            sources["product_category"].select("category_id"), "category_id", "left_semi"
        )
        return sources["product"].join(sub.select("subcategory_id"), "subcategory_id", "left_semi").count()

    def sales_people() -> int:
        named = sources["sales_person"].join(sources["person"].select("entity_id"), "entity_id", "left_semi")
        return named.where(F.col("entity_id") != dims.UNKNOWN_SALES_PERSON_ID).count() + 1

    # (check, expected, actual): each side is an independent count, run as concurrent jobs.
    specs = [(f"staged_{t}", source(t), mart(staged_name(t))) for t in SOURCE_TABLES] + [
        ("fact_lines", fact_lines, mart("fact_sales")),
        ("summary_orders", fact_orders, mart("fact_sales_summary")),
        ("customers", source("sales_customer"), mart("dim_customer")),
        ("products", products, mart("dim_product")),
        ("sales_people", sales_people, mart("dim_sales_person")),
        ("offers", source("special_offer"), mart("dim_special_offer")),
    ]
    with ThreadPoolExecutor(max_workers=build.parallelism) as pool:
        futures = [(name, pool.submit(exp), pool.submit(act)) for name, exp, act in specs]
        checks = [(name, e.result(), a.result()) for name, e, a in futures]
    rows = [(name, expected, actual, expected == actual) for name, expected, actual in checks]
    return spark.createDataFrame(rows, RECONCILE_SCHEMA)
