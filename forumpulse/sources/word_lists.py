"""Build the lexicon, stop word and forum lookup tables from text files and lists of strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.numbers import parse_number
from forumpulse.sources.files import read_lines

# English words that intensify, dampen or negate the words after them, in cleaned form. BOOST is the
# published valence adjustment for intensifiers and dampeners.
INTENSIFIERS = """
    absolutely amazingly awfully completely considerably decidedly deeply effing enormously entirely especially
    exceptionally extremely fabulously flippin flipping frickin fricking friggin frigging fucking fully greatly
    hella highly hugely incredibly intensely majorly more most particularly purely quite really remarkably so
    substantially thoroughly totally tremendously uber unbelievably unusually utterly very
""".split()
DAMPENERS = """
    almost barely hardly kinda kindof less little marginally occasionally partly scarcely slightly somewhat
    sorta sortof
""".split()
NEGATORS = """
    aint arent cannot cant couldnt darent despite didnt doesnt dont hadnt hasnt havent isnt mightnt mustnt neednt
    neither never none nope nor not nothing nowhere oughtnt rarely seldom shant shouldnt uhuh wasnt werent
    without wont wouldnt
""".split()
BOOST = 0.293


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Build a lexicon from the modifiers above and a tab-separated ratings file of words and valences.

    Extra fields and lines without a numeric valence are ignored. For duplicate words, the last entry is kept.
    """
    fields = F.split("line", "\t")
    word = F.col("word")
    ratings_df = (
        read_lines(spark, path)
        .select(
            "line_no",
            F.get(fields, 0).alias("word"),
            parse_number(F.get(fields, 1)).alias("valence"),
        )
        .dropna()
        .groupBy("word")
        .agg(F.max_by("valence", "line_no").alias("valence"))
    )
    modifiers_df = create_lookup_table(
        spark, "word", [*INTENSIFIERS, *DAMPENERS, *NEGATORS]
    )
    boost = F.when(word.isin(INTENSIFIERS), BOOST).when(word.isin(DAMPENERS), -BOOST)
    return ratings_df.join(modifiers_df, "word", "full").withColumns(
        {"boost": boost, "negates": word.isin(NEGATORS)}
    )


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read stop words from a file with one word per line."""
    return (
        read_lines(spark, path)
        .select(F.lower(F.trim("line")).alias("word"))
        .filter(F.col("word") != "")
        .distinct()
    )


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words."""
    return create_lookup_table(
        spark, "word", StopWordsRemover.loadDefaultStopWords("english")
    )


def create_lookup_table(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame of the distinct ``values``."""
    return spark.tvf.explode(F.lit(sorted(set(values))).cast("array<string>")).toDF(
        column
    )
