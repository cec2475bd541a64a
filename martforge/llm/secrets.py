"""Finding credentials in texts, and linking parts that only mean something together.

Some patterns are enough by themselves: an assigned password, a cloud access key, a
long hexadecimal key. Others are weak: a random-looking word, an account name, an
address. A weak part is reported only if a complementary one lies close to it in the
same text, as in a connection's address followed by its key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.stored import stored
from martforge.llm.text_sql import let, text_key

# Code points between the end of a part and the start of the next that belongs to it, at most.
REACH = 200


@dataclass(frozen=True)
class Kind:
    """A pattern, what part of a credential it finds, and what a match must also meet."""

    name: str
    pattern: str
    part: str
    strong: bool = True
    group: int = 0
    least: int = 1
    also: str | None = None


KINDS = (
    Kind(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "secret",
        group=2,
        least=8,
    ),
    Kind("access", "AKIA[A-Z0-9]+", "identifier", least=16),
    Kind("hex", "[0-9a-f]{32,}", "secret", least=32),
    # A long word of letters and digits in both cases.
    Kind("word", "[A-Za-z0-9+/_-]{20,}", "secret", False, also="^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"),
    Kind("account", r"""(?i:user(name)?|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+""", "identifier", False),
    Kind("endpoint", "[a-z]+://[A-Za-z0-9.:/_-]+", "endpoint", False),
)


def _matches(text: Column, kind: Kind) -> Column:
    """The kind's matches in order, each with the length of the text before it since the last one."""

    def both(gaps: Column) -> Column:
        return let(
            F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
            lambda found: F.transform(
                found,
                lambda match, i: F.struct(
                    F.lit(kind.name).alias("kind"),
                    i.alias("at"),
                    F.length(F.get(gaps, i)).alias("gap"),
                    F.length(match).alias("length"),
                    good(match).alias("good"),
                ),
            ),
        )

    def good(match: Column) -> Column:
        value = F.regexp_extract(match, kind.pattern, kind.group) if kind.group else match
        enough = F.length(value) >= kind.least
        return enough & match.rlike(kind.also) if kind.also else enough

    none = F.array().cast("array<struct<kind:string,at:int,gap:int,length:int,good:boolean>>")
    return F.when(text.rlike(kind.pattern), let(F.split(text, kind.pattern, -1), both)).otherwise(none)


def credential_parts(df: DataFrame, key: str, text: str, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Every match of every kind: key, text_key, kind, start and end in code points (end exclusive)."""
    found = df.where(F.col(text).isNotNull()).select(
        F.col(key).alias("key"),
        text_key(F.col(text)).alias("text_key"),
        F.explode(F.concat(*[_matches(F.col(text), kind) for kind in kinds])).alias("m"),
    )
    row = found.select("key", "text_key", "m.*").dropDuplicates(["key", "text_key", "kind", "at"])
    so_far = Window.partitionBy("key", "text_key", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return row.withColumn("end", end).where("good").select(
        "key", "text_key", "kind", (F.col("end") - F.col("length")).alias("start"), "end"
    )


def link_parts(parts: DataFrame, kinds: tuple[Kind, ...] = KINDS, reach: int = REACH) -> DataFrame:
    """The strong parts, and the weak ones with a part of another sort within reach.

    An interval join on cells of `reach` code points. What follows a part is looked up
    from its end by where it starts, what precedes it from its start by where it ends. A
    cell holds few parts, since those of a kind do not overlap.
    """
    part = F.create_map(*[F.lit(x) for k in kinds for x in (k.name, k.part)])
    strong = [k.name for k in kinds if k.strong]
    cell = lambda edge: F.floor(F.col(edge) / reach)
    # The step is 1 if the other part follows, and -1 if it precedes.
    placed = parts.withColumn("part", part[F.col("kind")]).withColumn("step", F.explode(F.array(F.lit(1), F.lit(-1))))
    weak = (
        placed.where(~F.col("kind").isin(strong))
        .withColumn("edge", F.when(F.col("step") == 1, F.col("end")).otherwise(F.col("start")))
        .withColumn("near", F.explode(F.array(cell("edge"), cell("edge") + F.col("step"))))
    )
    other = placed.withColumn("edge", F.when(F.col("step") == 1, F.col("start")).otherwise(F.col("end")))
    other = other.withColumn("cell", cell("edge"))
    other = other.select(*[F.col(c).alias(f"other_{c}") for c in ("key", "text_key", "part", "step", "cell", "edge")])
    linked = weak.join(
        other,
        F.col("key").eqNullSafe(F.col("other_key"))
        & (F.col("text_key") == F.col("other_text_key"))
        & (F.col("step") == F.col("other_step"))
        & (F.col("near") == F.col("other_cell"))
        & (F.col("part") != F.col("other_part"))
        & (F.col("step") * (F.col("other_edge") - F.col("edge"))).between(0, reach),
        "left_semi",
    )
    return parts.where(F.col("kind").isin(strong)).unionByName(linked.select(*parts.columns).distinct())


def find_secrets(df: DataFrame, key: str = "doc_id", text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """df with `secrets`: the spans found in each whole text, in order.

    secrets is an array of (start, place, end, kind), positions in code points with the
    end exclusive, place the kind's place in `kinds`. It is empty for texts without
    findings, also NULL and empty ones. Repeated rows get equal spans; an existing
    column `secrets` is replaced.
    """
    # The parts are read twice: as candidates and as their partners.
    parts = stored(credential_parts(df, key, text, kinds), "credential-parts")
    place = F.create_map(*[F.lit(x) for i, k in enumerate(kinds) for x in (k.name, i)])
    spans = link_parts(parts, kinds).groupBy("key", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", place[F.col("kind")].alias("place"), "end", "kind"))).alias("_spans")
    ).toDF("_of_key", "_of_text", "_spans")
    joined = df.withColumn("_text_key", text_key(F.col(text))).join(
        spans, F.col(key).eqNullSafe(F.col("_of_key")) & (F.col("_text_key") == F.col("_of_text")), "left"
    )
    none = F.array().cast(spans.schema["_spans"].dataType)
    return joined.withColumn("secrets", F.coalesce("_spans", none)).drop("_of_key", "_of_text", "_text_key", "_spans")
