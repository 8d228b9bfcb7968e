"""Which words go with praise and which with complaint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.reviews import distinct_reviews
from tablewright.sources.tables import read_table


def word_ratings(reviews: DataFrame) -> DataFrame:
    """Per word, the number of reviews that contain it and the mean of their stars.

    A word is a letter with all letters and combining marks that follow it, in lower case by Unicode's rules; anything
    else separates words. A review counts once for each of its words, and repeated rows of a review_id count once. Words
    leave each text straight into a partial aggregate, so a common word crosses the network once per task.
    """
    words = F.regexp_extract_all("text", F.lit(r"\p{L}[\p{L}\p{M}]*"), 0)
    words = F.array_distinct(F.transform(words, F.lower))
    return (
        distinct_reviews(reviews, ["stars", "text"])
        .select("stars", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("reviews"), F.avg("stars").alias("mean_stars"))
    )


def review_word_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word ratings over all reviews."""
    return word_ratings(read_table(spark, base_dir, "reviews"))


WORD_RATINGS_SQL = r"""
WITH once AS (SELECT DISTINCT review_id, stars, text FROM reviews),
words AS (SELECT DISTINCT review_id, stars, lower(unnest(regexp_extract_all(text, '\p{L}[\p{L}\p{M}]*'))) AS word FROM once)
SELECT word, count(*) AS reviews, avg(stars) AS mean_stars FROM words GROUP BY word
"""
