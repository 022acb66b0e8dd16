import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from titlebridge.functions.text import (
    ACCENT_PRESERVING_ANALYZER,
    COMBINED_ANALYZER,
    TITLE_ANALYZER,
    accent_table,
    character_ngrams,
)
from titlebridge.functions.titles import strip_namespace


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    "analyzer, text, terms",
    [
        (TITLE_ANALYZER, "Chemický VZOREC", ["chemicky", "vzorec"]),
        (TITLE_ANALYZER, "The a of x Ôn theory of", ["on", "theory"]),
        (
            TITLE_ANALYZER,
            "v.k. 3.14 ab..cd L'eau Jan~cswiki",
            ["v.k", "3.14", "ab", "cd", "eau", "jan", "cswiki"],
        ),
        (TITLE_ANALYZER, "Straße Œuvre Łódź ß", ["strasse", "oeuvre", "lodz"]),
        (TITLE_ANALYZER, "re\u0301sume one_word", ["re", "sume", "one_word"]),
        (TITLE_ANALYZER, "ΟΔΟΣ Йод İ 𐐀 𐐀𐐁", ["οδος", "йод", "i\u0307", "𐐨𐐩"]),
        (TITLE_ANALYZER, "?!", []),
        (TITLE_ANALYZER, None, []),
        (
            COMBINED_ANALYZER,
            "The L'eau d’Été x 'y'",
            ["the", "l'eau", "d’ete", "x", "y"],
        ),
        (ACCENT_PRESERVING_ANALYZER, "The Chemický x", ["chemický"]),
    ],
)
def test_analyzer_produces_expected_terms(spark, analyzer, text, terms):
    assert evaluate(spark, analyzer.terms(F.lit(text).cast("string"))) == terms


def test_long_text_is_tokenized_without_truncation(spark):
    text = F.concat(F.repeat(F.lit("ab."), 50_000), F.repeat(F.lit("cd "), 50_000))
    assert evaluate(spark, F.size(TITLE_ANALYZER.terms(text))) == 50_000


def test_accent_table_covers_all_of_unicode():
    base_chars = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(128, sys.maxunicode + 1)
    }
    assert accent_table() == {
        char: base
        for char, base in base_chars.items()
        if base.isascii() and base.isalpha()
    }


def test_character_ngrams_count_code_points(spark):
    assert evaluate(spark, character_ngrams(F.lit("a𐐀bc"), 3)) == ["a𐐀b", "𐐀bc"]
    assert evaluate(spark, character_ngrams(F.lit("ab"), 3)) == []


@pytest.mark.parametrize(
    "translation, original, cleaned",
    [
        ("Kategorie:Praha", "Praha", "Praha"),
        ("Star Wars: IV", "Hviezdne vojny IV", " IV"),
        ("Star Wars: IV", "Hviezdne vojny: IV", "Star Wars: IV"),
        (":Kategorie:Praha", "Praha", ":Kategorie:Praha"),
        ("Kategorie:", "Praha", ""),
    ],
)
def test_strip_namespace(spark, translation, original, cleaned):
    assert (
        evaluate(spark, strip_namespace(F.lit(translation), F.lit(original))) == cleaned
    )
