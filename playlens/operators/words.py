"""Word counts over lines of text, without case folding, normalisation or punctuation removal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokenize(lines: DataFrame) -> DataFrame:
    """Split lines on spaces and return one ``word`` row per non-empty token."""
    return lines.select(F.explode(F.split("line", " ")).alias("word")).filter(
        F.col("word") != ""
    )


def filter_prefix(words: DataFrame, prefix: str = "wi") -> DataFrame:
    """Return the words that begin with ``prefix`` (case-sensitive)."""
    return words.filter(F.col("word").startswith(prefix))


def count_words(words: DataFrame) -> DataFrame:
    """Return ``(word, word_count)`` for each distinct word."""
    return words.groupBy("word").agg(F.count("*").alias("word_count"))


def count_words_with_prefix(lines: DataFrame, prefix: str = "wi") -> DataFrame:
    """Count the words that begin with ``prefix``, splitting only the lines that contain it."""
    candidate_lines = lines.filter(F.col("line").contains(prefix))
    return count_words(filter_prefix(tokenize(candidate_lines), prefix))
