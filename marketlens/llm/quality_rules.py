"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a ratio of counts over the whole text, every rule a lowest and
a highest value, and all of them become ordinary column expressions of one
``select``.  A text without words, null included, fails.  Each row is judged
alone, so repeated rows, empty tables and other columns have no influence.

Stop words are known for four languages.  Where a column ``lang`` names another one,
the rule on stop words does not apply; without a name it does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import WHITE_SPACE, WORD, table, words

SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
# Frequent function words of English, German, French and Spanish, in lower case.
STOP_WORDS = (
    "the of and to in a is that it for on was be as with by this are at from "
    "der die das und den von zu mit ist nicht ein eine auf sich des dem "
    "le la les de des et un une que qui est pour dans sur par au du en elle "
    "el los las del se por con una su para como y al"
).split()

# name: (counted, per, lowest, highest); a null bound is open.
THRESHOLDS = {
    "characters per word": ("word_chars", "n_words", 2.0, 20.0),
    "symbols per word": ("n_symbols", "n_words", None, 0.2),
    "stop words per word": ("n_stop_words", "n_words", 0.02, None),
    "repeated lines per line": ("n_dup_lines", "n_lines", None, 0.5),
}


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def repeated_words(tokens: Column, window: int = 3) -> Column:
    """Words inside windows of ``window`` words that occur more than once in the text.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window
    sort theirs: equal ones then stand side by side, and each covers the words
    up to the next one's start.
    """
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bound(ordered, lambda s: F.filter(
            F.transform(s, lambda x, k: F.when((F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"])),
            lambda i: i.isNotNull()))
        return bound(F.sort_array(repeated), lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - i, F.lit(window)))),
            F.lit(0), lambda a, b: a + b))

    hashes = F.transform(F.sequence(F.lit(0), F.size(tokens) - window), lambda i: F.xxhash64(*(tokens[i + k] for k in range(window))))
    return F.when(F.size(tokens) < window, 0).otherwise(
        bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))).cast("long")


def measures(text: Column) -> Column:
    """A struct of counts over a whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        repeated_words(w).alias("n_repeat_words"))
    of_lines = lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    return F.struct(
        bound(words(text), of_words).alias("of_words"),
        bound(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), of_lines).alias("of_lines"),
        F.length(F.regexp_replace(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))


def compiled(counts: dict[str, Column], thresholds: dict) -> Column:
    """True where every rule of the table holds for these counts; one on a null count does not apply."""
    held = F.lit(True)
    for counted, per, lowest, highest in thresholds.values():
        ratio = counts[counted] / F.nullif(counts[per], F.lit(0))
        held = held & (counts[counted].isNull() | F.coalesce(ratio.between(F.lit(lowest if lowest is not None else float("-inf")),
                                               F.lit(highest if highest is not None else float("inf"))), F.lit(False)))
    return held


def judged(docs: DataFrame, thresholds: dict = THRESHOLDS, name: str = "rules") -> DataFrame:
    """``docs`` (with ``text`` and maybe ``lang``) and the struct ``name``: all counts, ``base_failed`` and ``kept``.

    A column that already has this name is replaced.
    """
    counts = docs.withColumn(name, measures(F.col("text")))
    paths = ("of_words.n_words", "of_words.n_stop_words", "of_words.n_repeat_words", "of_lines.n_lines",
             "of_lines.n_dup_lines", "word_chars", "n_symbols")
    by_name = {path.rpartition(".")[2]: F.col(f"{name}.{path}") for path in paths}
    if "lang" in docs.columns:
        known = F.coalesce(F.lower("lang").isin(*STOP_WORD_LANGUAGES), F.lit(True))
        by_name["n_stop_words"] = F.when(known, by_name["n_stop_words"])
    failed = (by_name["n_words"] < LEAST_WORDS) | (100 * by_name["n_repeat_words"] > MOST_REPEATED_PERCENT * by_name["n_words"])
    return counts.withColumn(name, F.struct(
        *(column.alias(count) for count, column in by_name.items()),
        failed.alias("base_failed"), (~failed & compiled(by_name, thresholds)).alias("kept")))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judged(table(spark, data_dir, "documents").select("doc_id", "text", "lang")).select(
        "doc_id", *(f"rules.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "kept", "n_stop_words", "n_lines")))
