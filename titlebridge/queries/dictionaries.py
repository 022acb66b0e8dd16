"""Bilingual title and word dictionaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.languages import MAIN_LANGS, LANG_PAIR_COLUMNS, is_language_pair_in
from titlebridge.operators import lexicon, translations
from titlebridge.operators.indexing import analyse_translations
from titlebridge.queries import workspace
from titlebridge.scratch import new_scratch_path
from titlebridge.sources.inputs import InputTables
from titlebridge.sources.outputs import publish

MIN_PROBABILITY = 0.1


def bilingual_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a title dictionary, partitioned by language pair, and return its entries.

    Namespace prefixes are stripped and entries deduplicated, so it can serve as a glossary outside the wiki.
    """
    entries = translations.build_bilingual_dictionary(
        translations.translation_documents(*InputTables(spark, sf_dir).wiki())
    )
    return publish(
        entries, new_scratch_path(spark, "dictionary"), partition_by=LANG_PAIR_COLUMNS
    )


def term_lexicon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most likely translation of each word, per language pair.

    Words are paired by co-occurrence in source and translated titles, so they do not need a page of their own.
    """
    return lexicon.term_lexicon(
        workspace.analysed_translations(InputTables(spark, sf_dir))
    )


def word_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all word translations between the main languages with a probability of at least ``MIN_PROBABILITY``.

    Unlike :func:`term_lexicon`, this keeps multiple translations of an ambiguous word.
    """
    pages, links = InputTables(spark, sf_dir).wiki()
    documents = translations.translation_documents(
        pages, links.filter(is_language_pair_in(MAIN_LANGS))
    )
    return lexicon.word_alignment(analyse_translations(documents)).filter(
        F.round("probability", 6) >= MIN_PROBABILITY
    )
