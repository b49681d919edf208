"""Word counts over the ``documents`` table."""

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import words
from playlens.sources.tables import table_path
from playlens.sources.text import open_text


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return words.count_words(
        words.tokenize(open_text(spark, table_path(data_dir, "documents")))
    )


WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS word_count
FROM (SELECT unnest(regexp_extract_all(text, '[^ \r\n]+')) AS word FROM documents)
GROUP BY word
"""


def prefix_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word with the prefix ``wi``."""
    return words.count_words_with_prefix(
        open_text(spark, table_path(data_dir, "documents")), "wi"
    )


PREFIX_WORD_COUNTS_SQL = (
    f"SELECT * FROM ({WORD_COUNTS_SQL}) WHERE starts_with(word, 'wi')"
)
