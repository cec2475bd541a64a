"""Benchmark passages inside training documents, found through a positional inverted index.

The index stores where each word of the benchmark occurs in the documents. Every passage
of consecutive benchmark words is looked up by its rarest words first: their positions,
less their places in the item, give the shifts at which the item can lie over a document.
Only there the positions of its other words are intersected too.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.stored import stored

# Characters of a word in lower-cased text: ASCII digits and letters, and all that is not ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words of a passage that must lie at one shift before its other words are looked up.
RAREST_WORDS = 2
# Rarest words of an item that must occur close together for a proximity match.
NEAR_WORDS = 4
# Stands behind the last word of every document, so that its position is their number.
END_OF_TEXT = -1


def lower_words(text: Column) -> Column:
    """The words of a text, lower-cased from A to Z only; an empty array for NULL."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def positional_index(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings (row, id, at, term) of documents (id, text), for the words in vocabulary (word, term).

    `row` numbers the documents, so that rows with equal ids stay apart. Each document has
    a last posting of END_OF_TEXT, also one without words.
    """
    end = vocabulary.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(END_OF_TEXT).cast("long").alias("term"))
    terms = stored(vocabulary.select("word", "term").union(end), "index-terms")
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "id", lower_words(F.col("text")).alias("words"))
    words = texts.select("row", "id", F.posexplode(F.array_append("words", F.lit(""))).alias("at", "word"))
    return stored(words.join(terms, "word").select("row", "id", "at", "term"), "index-postings")


def _rarest_places(places: DataFrame, window: int) -> DataFrame:
    """The rarest words of every passage of an item: (term, item, place, needed).

    Passages with a word that no document has cannot occur and are left out.
    """
    length = F.least(F.lit(window), F.col("length"))
    first = F.greatest(F.col("place") - length + 1, F.lit(0))
    last = F.least(F.col("place"), F.col("length") - length)
    passage = Window.partitionBy("item", "start")
    rank = F.row_number().over(passage.orderBy("frequency", "place"))
    return (
        places.select("*", length.alias("words"), F.explode(F.sequence(first, last)).alias("start"))
        .select("*", rank.alias("rank"), F.min("frequency").over(passage).alias("least"))
        .where((F.col("rank") <= RAREST_WORDS) & (F.col("least") > 0))
        .select("term", "item", "place", F.least("words", F.lit(RAREST_WORDS)).alias("needed"))
        .distinct()
    )


def phrase_matches(index: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Stretches of documents that repeat at least one passage of an item: (row, item, begin, end).

    places: item, place, term, length (words of the item), frequency (postings of the term).
    A passage has `window` words, or all words of a shorter item. end is exclusive.
    """
    rarest = stored(_rarest_places(places, window), "rarest-places")
    shifts = (
        index.join(rarest, "term")
        .groupBy("row", "item", (F.col("at") - F.col("place")).alias("shift"))
        .agg(F.count(F.lit(1)).alias("found"), F.max("needed").alias("needed"))
        .where("found >= needed")
    )
    awaited = shifts.join(places, "item").select(
        "row", "item", "shift", "length", "term", (F.col("shift") + F.col("place")).cast("int").alias("at")
    )
    met = index.select("row", "at", "term").join(stored(awaited, "awaited-postings"), ["row", "at", "term"])
    # Consecutive positions have the same difference from their row number.
    number = F.row_number().over(Window.partitionBy("row", "item", "shift").orderBy("at"))
    return (
        met.withColumn("run", F.col("at") - number)
        .groupBy("row", "item", "shift", "run")
        .agg(F.min("at").alias("begin"), (F.max("at") + 1).alias("end"), F.first("length").alias("length"))
        .where(F.col("end") - F.col("begin") >= F.least(F.lit(window), F.col("length")))
        .select("row", "item", "begin", "end")
    )


def proximity_matches(index: DataFrame, places: DataFrame) -> DataFrame:
    """Documents that have an item's rarest words close together in any order: (row, item).

    The NEAR_WORDS rarest different words count, among those that some document has; they
    must lie within twice the item's length.
    """
    terms = places.where("frequency > 0").groupBy("item", "term", "frequency", "length").agg(F.min("place").alias("place"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("frequency", "place"))
    rarest = terms.select("item", "term", "length", rank.alias("rank")).where(F.col("rank") <= NEAR_WORDS)
    rarest = stored(rarest.withColumn("ranks", F.max("rank").over(Window.partitionBy("item"))), "rarest-words")
    so_far = Window.partitionBy("row", "item").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    latest = [F.max(F.when(F.col("rank") == r, F.col("at"))).over(so_far) for r in range(1, NEAR_WORDS + 1)]
    seen = sum((F.when(at.isNotNull(), 1).otherwise(0) for at in latest), F.lit(0))
    return (
        index.join(rarest, "term")
        .select("row", "item", "at", "length", "ranks", seen.alias("seen"), F.least(*latest).alias("earliest"))
        .where("seen = ranks AND at - earliest < 2 * length")
        .select("row", "item")
        .distinct()
    )


def find_leaks(
    df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", window: int = 10,
) -> DataFrame:
    """One row per row of df, with what it shares with the texts of a benchmark.

    Columns: key; n_words; n_hit, its words inside a repeated passage of `window` words (or
    of a whole shorter item); item_ids, the items with such passages as sorted strings;
    near_item_ids, those whose rarest words lie close together (see proximity_matches).

    NULL and empty texts have no words, match nothing, and as items are ignored. Items of
    equal words are looked up once and all listed; items without an id count for n_hit
    but are not listed. Rows of df with equal or NULL keys are judged apart.
    """
    named = benchmark.select(F.col(item_key).cast("string").alias("item_id"), lower_words(F.col(item_text)).alias("words"))
    named = named.where(F.size("words") > 0)
    items = stored(named.select("words").distinct().select(F.monotonically_increasing_id().alias("item"), "words"), "items")
    item_ids = stored(named.dropna(subset="item_id").join(items, "words").select("item", "item_id").distinct(), "item-ids")
    words = items.select("item", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
    vocabulary = stored(words.select("word").distinct().select("word", F.monotonically_increasing_id().alias("term")), "terms")

    index = positional_index(df.select(F.col(key).alias("id"), F.col(text).alias("text")), vocabulary)
    frequencies = index.groupBy("term").agg(F.count(F.lit(1)).alias("frequency"))
    places = words.join(vocabulary, "word").join(frequencies, "term", "left").fillna(0, "frequency").drop("word")
    places = stored(places, "item-places")

    def listed(found: DataFrame, name: str) -> DataFrame:
        ids = found.select("row", "item").distinct().join(item_ids, "item").select("row", "item_id").distinct()
        return ids.groupBy("row").agg(F.array_sort(F.collect_list("item_id")).alias(name))

    phrases = stored(phrase_matches(index, places, window), "phrase-matches")
    hit = phrases.select("row", F.explode(F.sequence("begin", F.col("end") - 1)).alias("at")).distinct()
    none = F.array().cast("array<string>")
    return (
        index.where(F.col("term") == END_OF_TEXT)
        .join(hit.groupBy("row").agg(F.count(F.lit(1)).alias("n_hit")), "row", "left")
        .join(listed(phrases, "item_ids"), "row", "left")
        .join(listed(proximity_matches(index, places), "near_item_ids"), "row", "left")
        .select(
            F.col("id").alias(key),
            F.col("at").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", none).alias("item_ids"),
            F.coalesce("near_item_ids", none).alias("near_item_ids"),
        )
    )
