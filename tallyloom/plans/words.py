"""The word list shared by the text jobs: stop words, sentiment lexicon and word vectors."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.tables import load_table


def load_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``word_list`` table, which has one row per lowercase ``word``."""
    return load_table(spark, data_dir, "word_list")


def select_stop_words(word_list: DataFrame) -> DataFrame:
    """Select the stop words from a word list."""
    return word_list.filter("is_stop").select("word")


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stop words from the word list in ``data_dir``."""
    return select_stop_words(load_word_list(spark, data_dir))
