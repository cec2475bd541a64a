"""Choosing documents so that each source gets its share of a mixture, without sorting them.

Every document has a fixed hash. A source takes whole rounds of its documents and, for
what is left of its target, those below a threshold. Sums by ranges of the hash show
which range holds the threshold; only that range is looked at more closely. A larger
target takes all that a smaller one does, and a rerun chooses the same documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.stored import stored
from martforge.llm.text_sql import WORD

# Bits of the hash that one histogram tells apart, and how many are taken after each other.
LEVEL_BITS = 12
LEVELS = 3

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MOST_ROUNDS = 2.0


def mix_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET,
    most: float = MOST_ROUNDS,
    least: float = 0.0,
) -> DataFrame:
    """sizes (source, source_size) with each source's target.

    The sources share `budget` times all sizes by weight; the weights repeat over the
    sources in order of their name, NULL last. No target is below `least` or above
    `most` times its source's size: what is beyond goes to the others by weight.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    table = F.array(*[F.lit(w) for w in weights])
    room = (
        sizes.withColumn("weight", F.get(table, place % len(weights)))
        .withColumn("room", (most - least) * F.col("source_size"))
        .withColumn("left", (budget - least) * F.sum("source_size").over(everything))
    )
    # Sources fill up in order of their room for each unit of weight.
    order = Window.orderBy(F.col("room") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    filled = (
        room.withColumn("given", F.coalesce(F.sum("room").over(before), F.lit(0.0)))
        .withColumn("weights", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("left") - F.col("given")) / F.col("weights"))
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("room"))
        .withColumn("last_level", F.min(F.when(~F.col("full"), F.struct("given", "level"))).over(everything)["level"])
    )
    extra = F.when(F.col("full"), F.col("room")).otherwise(F.col("last_level") * F.col("weight"))
    return filled.select("source", "source_size", (least * F.col("source_size") + extra).alias("target"))


def _place(level: int) -> Column:
    """The first level + 1 groups of LEVEL_BITS bits of a document's hash."""
    return F.shiftrightunsigned("hash", 64 - LEVEL_BITS * (level + 1))


def hash_thresholds(documents: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source, the hash place below which its documents fill its budget.

    documents: source, size, hash; budgets: source, left. A source whose documents do
    not exceed its budget gets no row.
    """
    state = budgets.select(F.col("source").alias("of"), "left", F.lit(0).cast("long").alias("threshold"))
    for level in range(LEVELS):
        own = F.col("source").eqNullSafe(F.col("of"))
        inside = own if not level else own & (_place(level - 1) == F.col("threshold"))
        sums = (
            documents.join(state, inside)
            .groupBy("of", "left", _place(level).alias("place"))
            .agg(F.sum("size").alias("words"))
        )
        so_far = Window.partitionBy("of").orderBy("place")
        # The first range in which the running sum passes the budget: at most 2**LEVEL_BITS rows a source.
        passed = sums.withColumn("sum", F.sum("words").over(so_far)).where("sum > left")
        state = passed.groupBy("of").agg(F.min_by(F.struct("place", "sum", "words", "left"), "place").alias("s"))
        state = stored(
            state.select(
                "of",
                (F.col("s.left") - F.col("s.sum") + F.col("s.words")).alias("left"),
                F.col("s.place").alias("threshold"),
                F.col("s.words").alias("words"),
            ),
            "mix-thresholds",
        )
    # What is left of the last range goes where the sum comes nearer to the budget.
    nearer = F.when(2 * F.col("left") > F.col("words"), 1).otherwise(0)
    return state.select("of", (F.col("threshold") + nearer).alias("threshold"))


def mix_sources(
    df: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET,
    most: float = MOST_ROUNDS,
    least: float = 0.0,
) -> DataFrame:
    """How often the mixture takes each document.

    Returns one row per row of df: key, source, size (words of the whole text, 0 for
    NULL), source_size, target of its source, and copies. See mix_targets for the
    parameters. Rows with equal keys are taken alike; an empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    documents = stored(
        df.select(key, F.col(source).alias("source"), size.alias("size"), F.xxhash64(key).alias("hash")), "mix-sizes"
    )
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(mix_targets(sizes, weights, budget, most, least), "mix-targets")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = targets.withColumn("rounds", rounds)
    budgets = targets.select("source", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("left"))
    thresholds = hash_thresholds(documents, budgets)
    plan = targets.join(thresholds, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "rounds", "threshold"
    )
    more = F.coalesce((_place(LEVELS - 1) < F.col("threshold")).cast("int"), F.lit(0))
    return documents.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        key, "source", "size", "source_size", "target", F.least(F.col("rounds") + more, F.lit(math.ceil(most))).cast("int").alias("copies")
    )


def take_mixture(df: DataFrame, key: str = "doc_id", **mix: object) -> DataFrame:
    """The rows of df as often as the mixture takes them; see mix_sources for the parameters."""
    taken = mix_sources(df, key=key, **mix).where("copies > 0").select(F.col(key).alias("_key"), F.col("copies").alias("_copies")).distinct()
    joined = df.join(taken, F.col(key).eqNullSafe(F.col("_key")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*df.columns)
