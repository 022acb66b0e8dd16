"""Text analysis for all writing systems: Unicode normalization, combining marks, and scripts without word spacing.

Spark has no built-in Unicode normalization, so that step runs in a Python UDF, which only receives non-ASCII values.
Tokenization and folding use native expressions.
"""

import unicodedata
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from titlebridge.functions.text import COMBINED_ANALYZER, TITLE_ANALYZER

# Additional ASCII foldings for letters that have no Unicode decomposition.
EXTRA_ASCII_FOLDINGS = (
    ("þ", "th"),
    ("ð", "d"),
    ("ħ", "h"),
    ("ı", "i"),
    ("ŋ", "n"),
    ("ŧ", "t"),
)

# Scripts written without spaces between words.
UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")

# This collation ignores differences in case, accents, width, ligatures and invisible characters.
CI_AI_COLLATION = "UNICODE_CI_AI"

# Matches a letter of an unspaced script, or the Japanese prolonged sound mark, with its combining marks.
_UNSPACED_CHAR_PATTERN = (
    "[[ー"
    + "".join(rf"\p{{Is{script}}}" for script in UNSPACED_SCRIPTS)
    + r"]&&[\p{L}\p{Nl}]]\p{M}*+"
)


def normalize_nfkc(text: Column | str) -> Column:
    """Normalize text to NFKC, composing accents and replacing ligatures, full-width letters and similar forms."""

    def normalize_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and unicodedata.normalize("NFKC", text)
                for text in batch.to_pylist()
            ],
            pa.string(),
        )

    non_ascii_text = F.when(
        F.octet_length(text) > F.length(text), F.make_valid_utf8(text)
    )
    return F.coalesce(F.arrow_udf(normalize_batch, "string")(non_ascii_text), text)


def plain_text(text: Column | str) -> Column:
    """Strip invisible format characters, apply :func:`normalize_nfkc`, and strip any remaining combining marks."""
    return F.regexp_replace(
        normalize_nfkc(F.regexp_replace(text, r"\p{Cf}", "")), r"\p{M}", ""
    )


def spaced_ideographs(text: Column | str) -> Column:
    """Apply :func:`normalize_nfkc` and pad each Han or Hiragana character with spaces to make it a separate token."""
    return F.regexp_replace(normalize_nfkc(text), r"[\p{IsHan}\p{IsHiragana}]", " $0 ")


def spaced_bigrams(text: Column | str) -> Column:
    """Apply :func:`normalize_nfkc` and expand unspaced scripts into space-separated unigrams and bigrams.

    ``東京都`` becomes ``東 東京 京 京都 都``. This supports substring search with few false positives.
    """
    return F.regexp_replace(
        normalize_nfkc(text),
        f"(?=({_UNSPACED_CHAR_PATTERN}{_UNSPACED_CHAR_PATTERN})|)({_UNSPACED_CHAR_PATTERN})",
        " $2 $1 ",
    )


def collation_key(text: Column | str) -> Column:
    """Apply ``CI_AI_COLLATION`` to text for use as a case- and accent-insensitive join or grouping key."""
    return F.collate(text, CI_AI_COLLATION)


PLAIN_ANALYZER = replace(
    TITLE_ANALYZER, prepare=plain_text, spellings=EXTRA_ASCII_FOLDINGS
)
ANY_SCRIPT_ANALYZER = replace(COMBINED_ANALYZER, prepare=spaced_ideographs, marks=True)
BIGRAM_ANALYZER = replace(ANY_SCRIPT_ANALYZER, prepare=spaced_bigrams)
