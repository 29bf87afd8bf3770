"""Line-first cleaning of documents.

Every line is judged on its own: does it read as prose (not symbols, shouting or
one word over and over), is it a menu or table of short items, is it standard
page text such as a cookie notice? Failing lines are removed, and a document
that loses too much of its text with them is rejected. All steps are Spark
expressions within a row, so a text is never split over rows or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
#: Standard page text, as it stands in web pages of the four languages.
BOILERPLATE = ("accept cookies|uses cookies|cookie policy|privacy policy|terms of (use|service)|all rights reserved"
               "|enable javascript|skip to (main )?content|sign up for our newsletter|click here to"
               "|alle rechte vorbehalten|verwendet cookies|tous droits réservés|utilise des cookies"
               "|todos los derechos reservados|utiliza cookies")
#: Letters that one such phrase accounts for at most, about a long sentence.
PHRASE_REACH = 200
#: Letters of the longest menu item.
ITEM_LENGTH = 40


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, BLANKS), lambda w: w != "")


def length_without(text: Column, pattern: str) -> Column:
    """Code points of ``text`` that no match of ``pattern`` covers."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def windows_of(words: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` words, in order."""
    def over(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (width - 1))
        windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + (k - 1)) for k in range(width)]))
        return F.when(F.size(hashes) >= width, windows).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), over)


def repeated_words(words: Column, width: int = 5) -> Column:
    """Words inside a ``width``-word window that occurs twice or more in the text."""
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = F.filter(F.transform(s, lambda x, k: F.when(
                (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"])), lambda i: i.isNotNull())
            # each repeated window covers its words up to the next repeated window's start
            return let(F.array_sort(same), lambda at: F.aggregate(
                F.transform(at, lambda i, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - i, F.lit(width)))),
                F.lit(0), lambda a, b: a + b))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(placed, repeats))

    return let(windows_of(words, width), covered).cast("long")


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def standard_letters(line: Column) -> Column:
    """Letters in sentences with standard page text, up to ``PHRASE_REACH`` for each phrase."""
    return total(F.transform(F.split(line, r"(?<=[.!?])\s+"), lambda s: F.least(
        F.length(s), PHRASE_REACH * (F.size(F.split(s, f"(?i){BOILERPLATE}")) - 1))))


def menu_letters(items: Column) -> Column:
    """Letters in short items, each with its separator."""
    return total(F.transform(items, lambda i: F.when(F.length(i) <= ITEM_LENGTH, F.length(i) + 3).otherwise(0)))


def line_kept(line: Column, max_symbols: float, max_capitals: float, min_distinct: float) -> Column:
    """True for a line that reads as running text; see ``clean_lines`` for the rules."""
    size = F.length(line)
    prose = (F.length(F.regexp_replace(line, SYMBOLS, "")) <= max_symbols * size)
    calm = (F.length(F.regexp_replace(line, r"[^\p{Lu}]+", "")) <= max_capitals * size) | (size < 20)
    menu = let(F.split(line, r" [|»·>] "), lambda items: (F.size(items) > 4) & (2 * menu_letters(items) > size))
    boilerplate = line.rlike(f"(?i){BOILERPLATE}") & (2 * standard_letters(line) > size)
    varied = let(F.split(line, BLANKS), lambda w: F.size(F.array_distinct(w)) >= min_distinct * F.sqrt(F.size(w).cast("double")))
    return prose & calm & ~menu & ~boilerplate & varied


def clean_lines(docs: DataFrame, text_col: str = "text", cleaned: str = "clean_text", share: str = "kept_share",
                max_symbols: float = 0.05, max_capitals: float = 0.5, min_distinct: float = 1.0) -> DataFrame:
    """Add the text without failing lines, and the share of its letters that stays.

    A line fails when symbols (``#*$%&|<>``) make up more than ``max_symbols`` of it,
    capitals more than ``max_capitals`` (from 20 letters on), when it has more than
    four items parted by ``|``, ``»``, ``·`` or ``>`` and short ones make up most of it,
    when sentences with standard page text make up most of it, or when it has fewer
    distinct words than ``min_distinct`` times the root of its words. Lines
    without a final full stop stay, as headings and lists need none. Null gives
    null and 0; a text without letters gives 0. All columns of ``docs`` stay.
    """
    text = docs[text_col]
    lines = F.filter(F.split(text, "\n"), lambda x: line_kept(x, max_symbols, max_capitals, min_distinct))
    return docs.withColumn(cleaned, F.array_join(lines, "\n")).withColumn(
        share, F.coalesce(F.try_divide(F.length(cleaned), F.length(text)), F.lit(0.0)))


def judge_documents(docs: DataFrame, min_share: float = 0.5, carry: list[str] | None = None, cleaned: str | None = None) -> DataFrame:
    """Count what a text is made of and decide whether to keep it.

    Per row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``kept_share``. A null text has no
    words and fails. ``kept`` needs a document that does not fail by its counts and keeps
    ``min_share`` of its text once its failing lines are gone. Columns named in ``carry`` follow, and the text
    without its failing lines as ``cleaned``, if that names a column.
    """
    carried = F.struct("doc_id", *(carry or [])).alias("_row")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        carried, F.col("text"),
        let(words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        length_without(text, BLANKS).alias("word_chars"), length_without(text, SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    failed = (F.col("w.n_words") < 10) | (100 * F.col("w.n_repeat_words") > 20 * F.col("w.n_words"))
    return (clean_lines(counted, cleaned="_clean")
            .select("_row.doc_id", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
                    failed.alias("base_failed"), (~failed & (F.col("kept_share") >= min_share)).alias("kept"), "kept_share",
                    *[f"_row.{c}" for c in carry or []], *([F.col("_clean").alias(cleaned)] if cleaned else [])))
