"""Language of a text, from its script and from words that only one language uses.

The words are the frequent ones of each language's documents that documents in the other
languages hardly contain. A language is named only if it is clearly ahead; all counting
happens in regular expressions inside the JVM, for chat turns and whole documents alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TELLING_WORDS = {
    "English": "the and of to is that it was for with this are by from at",
    "French": "et le les du pour une est qui par sur dans pas avec elle",
    "Spanish": "el y los del para las con su una por al",
    "German": "der die und von den das sich zu auf nicht für ein ist im dem eine als",
}
LANGUAGE_CODES = {"English": "en", "French": "fr", "Spanish": "es", "German": "de", "Arabic": "ar"}

LEAD = 1.5
"""Times the telling words of the runner-up that the best language needs."""


def _telling(text: Column, words: str) -> Column:
    return F.regexp_count(text, F.lit(rf"(?<!\p{{L}})(?:{words.replace(' ', '|')})(?!\p{{L}})"))


def add_language(df: DataFrame, text_column: str, name: str = "language") -> DataFrame:
    """Add 'English', 'French', 'Spanish', 'German', 'Arabic', or null where none is clearly ahead.

    A text with more Arabic than Latin letters is Arabic. Null and empty texts have no language.
    """
    text = F.lower(F.col(text_column))
    counts = F.array(*[F.struct(_telling(text, words).alias("n"), F.lit(language).alias("language")) for language, words in TELLING_WORDS.items()])
    arabic = F.regexp_count(text, F.lit(r"\p{IsArabic}")) > F.regexp_count(text, F.lit(r"\p{IsLatin}"))
    ranked = df.withColumn("__ranked", F.sort_array(counts, asc=False))
    best, second = F.get("__ranked", 0), F.get("__ranked", 1)
    latin = F.when((best["n"] > 0) & (best["n"] >= LEAD * second["n"]), best["language"])
    return ranked.withColumn(name, F.when(arabic, "Arabic").otherwise(latin)).drop("__ranked")


def language_code(name: Column) -> Column:
    m = F.create_map(*[x for k, v in LANGUAGE_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, name)
