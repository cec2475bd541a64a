"""Removing lines that repeat, or nearly repeat, an earlier line of the corpus.

An exact set-similarity join over the lines' words. The words of a line are put in order
of rarity; lines that are alike must share one of their rarest, so only those meet. Sizes,
positions and a bitmap of all words rule out most pairs where they meet, and the sets of
the rest are compared in full. A line goes as soon as one earlier line is like it. So each
line is first compared with the earliest holders of its rarest words, and only lines that
do not match them meet all others. A large group of near copies then costs about one
comparison per line, not one per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.stored import stored
from martforge.llm.text_sql import let, without_lines

PERCENT = 80
# Ranges of the word hash whose frequency is counted.
RANGE_BITS = 18
# Size of the table that tells which lines may be among those looked up.
MARK_BITS = 25

# Lines of more than so many words spread their bitmap over 2 and 4 columns. In a narrower one
# the bits of long lines cancel out, so that unrelated lines look alike.
WIDER_FROM, WIDEST_FROM = 64, 160

PLACE = ("key", "row", "at")
BITMAP = ("bits0", "bits1", "bits2", "bits3")


def _even(text: Column) -> Column:
    """The text in lower case, with one space for each run of white space within a line."""
    return F.regexp_replace(F.lower(text), r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " ")


def _range(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - RANGE_BITS).cast("int")


def word_set(line: Column) -> Column:
    """Hashes of the distinct words of an evened line."""
    return F.array_distinct(F.transform(F.split(line, " ", -1), lambda word: F.xxhash64(word)))


def _mark() -> tuple[Column, Column]:
    """A place's bit in the table of marks: the slot of 64 bits that holds it, and the bit alone."""
    spot = F.pmod(F.xxhash64(*PLACE), F.lit(1 << MARK_BITS))
    return F.shiftright(spot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), spot.bitwiseAND(63).cast("int"))


def lines_at(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines at the places in `wanted` (id, key, row, at), as written: (id, line).

    The marks of the wanted places go to the texts first, so that few other lines are shuffled.
    They take at most 2**MARK_BITS bits, however many lines are wanted.
    """
    slot, bit = _mark()
    marks = wanted.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("marks"))
    lines = documents.select("key", "row", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    marked = lines.join(F.broadcast(marks), slot == F.col("slot")).where(F.col("marks").bitwiseAND(bit) != 0)
    places = wanted.toDF("id", "of_key", "of_row", "of_at")
    same = F.col("key").eqNullSafe(F.col("of_key")) & (F.col("row") == F.col("of_row")) & (F.col("at") == F.col("of_at"))
    # Rows with equal key and text hold the same lines, so one of them is enough.
    return marked.join(places, same).select("id", "line").dropDuplicates(["id"])


def line_places(documents: DataFrame) -> DataFrame:
    """Every line with words: its place, its evened text and a 128-bit fingerprint."""
    every = documents.select("key", "row", F.posexplode(F.split(_even(F.col("text")), "\n", -1)).alias("at", "line"))
    trimmed = every.select(*PLACE, F.trim("line").alias("line")).where("line != ''")
    return trimmed.select("*", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))


def rarity_ranks(documents: DataFrame) -> Column:
    """An array with the rank of each range of the word hash, the rarest ones lowest."""
    words = documents.select(F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+", -1)).alias("word"))
    ranges = words.groupBy(_range(F.xxhash64("word")).alias("range"))
    # At most 2**RANGE_BITS rows, however large the corpus is.
    ranks = [0] * (1 << RANGE_BITS)
    for row in ranges.agg(F.least(F.floor(4 * F.log2(F.count(F.lit(1)) + 1)), F.lit(127)).alias("rank")).collect():
        ranks[row["range"]] = row["rank"]
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<long>")


def _bitmap(words: Column) -> list[Column]:
    """The columns BITMAP of a set of hashed words, each of which flips one bit.

    So two lines' bitmaps differ in no more bits than there are words in only one of them.
    The columns that a line does not use are 0.
    """
    n = F.size(words)
    none = F.lit(0).cast("long")
    last = F.when(n > WIDEST_FROM, 3).when(n > WIDER_FROM, 1).otherwise(0)

    def column(number: int) -> Column:
        def flip(bits: Column, word: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int"))
            return F.when(F.shiftright(word, 6).bitwiseAND(last) == number, bits.bitwiseXOR(bit)).otherwise(bits)

        return F.when(last >= number, F.aggregate(words, none, flip)).otherwise(none)

    return [column(number).alias(name) for number, name in enumerate(BITMAP)]


def _different_bits() -> Column:
    """In how many bits the bitmaps of a pair differ, both folded to the width of the narrower one."""
    one, two, three, four = [F.col(name).bitwiseXOR(F.col(f"later_{name}")) for name in BITMAP]
    even, odd = one.bitwiseXOR(three), two.bitwiseXOR(four)
    fewest = F.least("n", "later_n")
    return (
        F.when(fewest > WIDEST_FROM, F.bit_count(one) + F.bit_count(two) + F.bit_count(three) + F.bit_count(four))
        .when(fewest > WIDER_FROM, F.bit_count(even) + F.bit_count(odd))
        .otherwise(F.bit_count(even.bitwiseXOR(odd)))
    )


def distinct_lines(documents: DataFrame, ranks: Column, percent: int) -> DataFrame:
    """One row per different line: its first place, an id that ascends with the place, its
    number of words, a bitmap of them, and its rarest ones, one of which a line that is alike
    must share.

    Each word flips one bit of the bitmap (see _bitmap).
    """
    ordered = lambda s: F.shiftleft(F.get(ranks, _range(s)), 56).bitwiseOR(F.shiftrightunsigned(s, 8))
    first = lambda found: F.slice(
        F.sort_array(F.transform(found, ordered)), 1, F.size(found) - F.ceil(percent * F.size(found) / 100).cast("int") + 1
    )
    # 31 bits are enough for lines to meet: words that agree in them only cause more comparisons.
    rarest = lambda found: F.transform(first(found), lambda word: word.bitwiseAND((1 << 31) - 1).cast("int"))
    measured = let(word_set(F.col("line")), lambda s: F.struct(F.size(s).alias("n"), *_bitmap(s), rarest(s).alias("rarest")))
    firsts = (
        line_places(documents)
        .select("a", "b", F.struct(*PLACE).alias("place"), measured.alias("m"))
        .groupBy("a", "b")
        .agg(F.min("place").alias("place"), F.first("m").alias("m"))
    )
    in_order = firsts.select("a", "b", "place.*", "m.*").orderBy(*PLACE)
    return stored(in_order.withColumn("id", F.monotonically_increasing_id()), "distinct-lines")


def _may_be_alike(percent: int) -> Column:
    """False for pairs whose sizes, bitmaps or positions of their first shared word rule a match out."""
    total = F.col("n") + F.col("later_n")
    left = F.least(F.col("n") - F.col("position"), F.col("later_n") - F.col("later_position"))
    # Words that alike lines have in common, and in only one of them.
    shared = percent * total / (100 + percent)
    return (
        (F.col("id") < F.col("later_id"))
        & (100 * F.least("n", "later_n") >= percent * F.greatest("n", "later_n"))
        & (left >= shared)
        & (_different_bits() <= total - 2 * shared)
    )


def _later(entries: DataFrame) -> DataFrame:
    return entries.select("word", *[F.col(c).alias(f"later_{c}") for c in ("id", "n", *BITMAP, "position")])


def _matched(pairs: DataFrame, documents: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Ids of the later lines of the pairs (id, later_id) whose word sets are alike."""
    pairs = stored(pairs, "line-pairs")
    ids = pairs.select("id").union(pairs.select("later_id")).distinct()
    wanted = stored(distinct.select("id", *PLACE).join(ids, "id", "left_semi"), "line-holders")
    words = word_set(F.trim(_even(F.col("line"))))
    sets = stored(lines_at(documents, wanted).select("id", words.alias("set")), "line-words")
    both = pairs.join(sets.toDF("id", "one"), "id").join(sets.toDF("later_id", "two"), "later_id")
    shared = F.size(F.array_intersect("one", "two"))
    alike = 100 * shared >= percent * (F.size("one") + F.size("two") - shared)
    return stored(both.where(alike).select(F.col("later_id").alias("id")).distinct(), "similar-lines")


def similar_lines(documents: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Ids of the different lines that are like an earlier one."""
    entries = lambda lines: lines.select("id", "n", *BITMAP, F.posexplode("rarest").alias("position", "word")).repartition("word")
    # No value is NULL; saying so keeps both sides of the join equal, and Spark shuffles them once.
    every = entries(distinct.where(" AND ".join(f"{c} IS NOT NULL" for c in ("id", "n", *BITMAP))))
    every = every.where("word IS NOT NULL")
    holders = every.groupBy("word").agg(F.min(F.struct("id", "n", *BITMAP, "position")).alias("first"))
    met = holders.select("word", "first.*").join(_later(every), "word").where(_may_be_alike(percent))
    shared = met.groupBy("id", "later_id").agg(F.count(F.lit(1)).alias("shared"))
    nearest = shared.groupBy("later_id").agg(F.max_by("id", F.struct("shared", "id")).alias("id"))
    like_first = _matched(nearest.select("id", "later_id"), documents, distinct, percent)

    # Lines are marked before their words are spread, and most words move once for both sides.
    marked = distinct.select("id", "n", *BITMAP, "rarest").join(like_first.withColumn("decided", F.lit(True)), "id", "left")
    undecided = entries(marked.where("decided IS NULL"))
    pairs = [
        earlier.join(_later(undecided), "word").where(_may_be_alike(percent)).select("id", "later_id")
        for earlier in (undecided, entries(marked.where("decided")))
    ]
    return like_first.union(_matched(pairs[0].union(pairs[1]).distinct(), documents, distinct, percent))


def remove_repeated_lines(
    df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT
) -> DataFrame:
    """df without the lines that repeat an earlier one, and with `removed_lines`, their places.

    Earlier means a smaller key, or the same document further up. Lines are alike if their
    sets of words have a Jaccard similarity of at least percent / 100; case, spacing, order
    and repetition do not count. Lines without words stay, and so do NULL texts; a text
    may become empty. Rows with equal key and text are treated as one and end alike. An
    existing column `removed_lines` is replaced.
    """
    documents = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("row"), F.col(text).alias("text"))
    distinct = distinct_lines(documents, rarity_ranks(documents), percent)
    similar = similar_lines(documents, distinct, percent).select("id", F.lit(True).alias("similar"))
    firsts = distinct.join(similar, "id", "left").select("a", "b", F.struct(*PLACE).alias("first"), "similar")
    removed = (
        line_places(documents)
        .drop("line")
        .join(firsts, ["a", "b"])
        .where(F.col("similar") | (F.struct(*PLACE) != F.col("first")))
        .groupBy("key", "row")
        .agg(F.sort_array(F.collect_set("at")).alias("_removed"))
        .toDF("_key", "_row", "_removed")
    )
    removed = stored(removed, "removed-lines")
    # The hash is a column of its own, so that texts which are not used later are not shuffled.
    hashed = df.withColumn("_text_row", F.xxhash64(text))
    joined = hashed.join(removed, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_text_row") == F.col("_row")), "left")
    gone = F.coalesce("_removed", F.array().cast("array<int>"))
    return (
        joined.withColumn("removed_lines", gone)
        .withColumn(text, without_lines(F.col(text), F.col("removed_lines")))
        .drop("_key", "_row", "_removed", "_text_row")
    )
