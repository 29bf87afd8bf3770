"""Words that mark bad reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import count_where, ratio

WORD = r"[\p{L}\p{M}]+"


def review_words(reviews: DataFrame) -> DataFrame:
    """``review_score, words``: the different words of each review's title and message, in lower case.

    A word is an unbroken run of letters and combining marks, so accents stay
    and digits, punctuation, line breaks and emoji separate words.
    """
    text = F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message"))
    return reviews.select("review_score", F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), 0)).alias("words"))


def complaint_words(reviews: DataFrame) -> DataFrame:
    """How many bad (1 or 2) and good (4 or 5) reviews hold each word, and the ratio of the two shares.

    ``lift`` is the word's share of the bad reviews with text over its share of
    the good ones: above 1 it marks complaints. It is NULL for a word that no good review holds.
    """
    bad, good = F.col("review_score").isin(1, 2), F.col("review_score").isin(4, 5)
    judged = review_words(reviews).where((bad | good) & (F.size("words") > 0))
    totals = judged.agg(count_where(bad).alias("all_bad"), count_where(good).alias("all_good"))
    words = judged.select("review_score", F.explode("words").alias("word")).groupBy("word").agg(
        count_where(bad).alias("nb_bad"), count_where(good).alias("nb_good"))
    return words.crossJoin(F.broadcast(totals)).select(
        "word", "nb_bad", "nb_good", F.try_divide(ratio("nb_bad", "all_bad"), ratio("nb_good", "all_good")).alias("lift"))
