"""Quality rules on documents, among them how often their lines recur on the same host.

Menus, licence notes and other boilerplate are lines that many documents of a host
share. Such lines are removed, and a document that has little left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.text_sql import WORD, let, lines, text_key, without_lines, words

# A line is boilerplate if so many different documents of a host have it.
LEAST_DOCUMENTS = 20
# Lines of fewer words also recur by chance, so they must be in such a share of them too.
LONG_LINE_WORDS = 10
HOST_SHARE = 0.02
# A document is depleted if less than this share of its words is left.
LEAST_LEFT = 0.3
# Rules on the document alone.
LEAST_WORDS = 10
WINDOW_WORDS = 5
MOST_REPEATED_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"


def repeated_window_words(tokens: Column, width: int = WINDOW_WORDS) -> Column:
    """How many words lie in windows of `width` words that occur twice or more.

    Windows are compared by their hash. Sorting puts equal ones side by side; the
    words that the repeated ones cover are summed in order of position.
    """

    def windows(hashes: Column) -> Column:
        first = F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
        return F.transform(first, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, width)]))

    def repeated(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        same = lambda s, w, i: F.coalesce(F.get(s, i)["h"] == w["h"], F.lit(False))
        twice = let(ordered, lambda s: F.filter(s, lambda w, i: same(s, w, i - 1) | same(s, w, i + 1)))
        return F.sort_array(F.transform(twice, lambda w: w["at"]))

    def covered(at: Column) -> Column:
        fresh = F.transform(at, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width))))
        return F.aggregate(fresh, F.lit(0), lambda total, n: total + n)

    def count(found: Column) -> Column:
        distinct = F.size(F.array_distinct(found)) == F.size(found)
        return F.when(distinct, F.lit(0)).otherwise(let(repeated(found), covered))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda hashes: let(windows(hashes), count))


def shared_lines(df: DataFrame, host: str, key: str, text: str) -> DataFrame:
    """Where documents have lines that are boilerplate on their host.

    One row per document key, text fingerprint and line position, with the line's
    number of words. Lines are compared without regard to case, digits and spacing.
    """
    plain = lambda line: F.trim(
        F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), r"[\x20\x09-\x0D]+", " ")
    )
    own = df.select(
        F.col(key).alias("key"),
        F.col(host).alias("host"),
        text_key(F.col(text)).alias("text_key"),
        F.transform(
            lines(F.col(text)),
            lambda line: F.struct(F.xxhash64(plain(line)).alias("line"), F.regexp_count(line, F.lit(WORD)).alias("n")),
        ).alias("lines"),
    )
    # A repeated row is not another document.
    once = own.dropDuplicates(["key", "host", "text_key"])
    counts = once.select("host", F.inline(F.array_distinct("lines"))).groupBy("host", "line", "n").count()
    hosts = once.groupBy(F.col("host").alias("of")).agg(F.count(F.lit(1)).alias("documents"))
    often = (
        counts.where(F.col("count") >= LEAST_DOCUMENTS)
        .join(hosts, F.col("host").eqNullSafe(F.col("of")))
        .where((F.col("n") >= LONG_LINE_WORDS) | (F.col("count") >= HOST_SHARE * F.col("documents")))
        .select(F.col("of"), F.col("line").alias("often"))
    )
    placed = own.select("key", "host", "text_key", F.posexplode("lines").alias("at", "l"))
    placed = placed.select("key", "host", "text_key", "at", "l.*").where("n > 0")
    found = placed.join(often, (F.col("line") == F.col("often")) & F.col("host").eqNullSafe(F.col("of")), "left_semi")
    return found.select("key", "text_key", "at", "n").dropDuplicates(["key", "text_key", "at"])


def judge_documents(df: DataFrame, host: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """df with measures of each whole text, its text without boilerplate, and a verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    boilerplate_words, clean_text and kept; existing columns of these names are
    replaced. A NULL or empty text has no words and fails. Documents without a host
    are judged as one host. Repeated rows get equal verdicts.
    """
    removed = shared_lines(df, host, key, text).groupBy("key", "text_key").agg(
        F.sum("n").alias("_n"), F.sort_array(F.collect_list("at")).alias("_at")
    ).toDF("_of_key", "_of_text", "_n", "_at")
    tokens = words(F.col(text))
    n_lines = F.filter(lines(F.col(text)), lambda line: line.rlike(WORD))
    measured = (
        df.withColumn("_text_key", text_key(F.col(text)))
        .withColumn(
            "_words",
            let(
                tokens,
                lambda w: F.struct(
                    F.size(w).cast("long").alias("n"),
                    F.length(F.array_join(w, "")).cast("long").alias("chars"),
                    repeated_window_words(w).cast("long").alias("repeated"),
                ),
            ),
        )
        .withColumn("n_words", F.col("_words.n"))
        .withColumn("word_chars", F.col("_words.chars"))
        .withColumn("n_symbols", F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long"))
        .withColumn("n_dup_lines", let(n_lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long"))
        .withColumn("n_repeat_words", F.col("_words.repeated"))
    )
    joined = measured.join(removed, F.col(key).eqNullSafe(F.col("_of_key")) & (F.col("_text_key") == F.col("_of_text")), "left")
    bad = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (
        joined.withColumn("base_failed", bad)
        .withColumn("boilerplate_words", F.coalesce("_n", F.lit(0)).cast("long"))
        .withColumn("clean_text", F.when(F.col("_n").isNull(), F.col(text)).otherwise(without_lines(F.col(text), F.col("_at"))))
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("n_words") - F.col("boilerplate_words") >= LEAST_LEFT * F.col("n_words"))
        )
        .drop("_text_key", "_words", "_of_key", "_of_text", "_n", "_at")
    )
