"""Helpers for the main languages, i.e. the wikis whose titles are indexed, searched and audited."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.functions.literals import literal_table

Langs = Sequence[str]

MAIN_LANGS: Langs = ("cs", "fi", "sk")

LANG_PAIR_COLUMNS = ["source_lang", "target_lang"]


def create_language_df(spark: SparkSession, langs: Langs) -> DataFrame:
    """Return one row per language, for reports that must list a language even when it has no data."""
    return literal_table(spark, [{"lang": lang} for lang in langs], "lang STRING")


def create_language_pair_df(spark: SparkSession, langs: Langs) -> DataFrame:
    """Return one row per ordered pair of different languages."""
    pairs = [dict(zip(LANG_PAIR_COLUMNS, pair)) for pair in permutations(langs, 2)]
    return literal_table(spark, pairs, "source_lang STRING, target_lang STRING")


def is_language_pair_in(langs: Langs) -> Column:
    """Return a predicate matching rows whose source and target are two different languages in ``langs``."""
    source = F.col("source_lang")
    target = F.col("target_lang")
    return source.isin(*langs) & target.isin(*langs) & (source != target)


def is_target_language_in(langs: Langs | None) -> Column:
    """Return a predicate matching rows whose target language is in ``langs``, or all rows if ``langs`` is ``None``."""
    return F.lit(True) if langs is None else F.col("target_lang").isin(list(langs))


def explode_other_languages(langs: Langs, lang_col: str) -> Column:
    """Explode each row into one row per language in ``langs``, excluding the language in ``lang_col``."""
    return F.explode(F.array_remove(F.lit(list(langs)), F.col(lang_col)))


def swap_language_pair(df: DataFrame) -> DataFrame:
    """Swap ``source_lang`` and ``target_lang``."""
    return df.withColumns(
        {"source_lang": F.col("target_lang"), "target_lang": F.col("source_lang")}
    )
