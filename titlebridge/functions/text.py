"""Text analysis: tokenize and normalize titles and search text into arrays of terms."""

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# English words too common to be worth indexing. They are dropped from titles of every language.
STOP_WORDS = tuple(
    "a an and are as at be by can for from have if in is it may not of on or tbd that the this to us we "
    "when will with yet you your".split()
)

# ASCII foldings for letters that have no canonical decomposition.
ASCII_FOLDINGS = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "ł": "l", "đ": "d"}

# The Angstrom sign is the highest code point that decomposes into an ASCII letter.
_MAX_ACCENTED_CODE_POINT = 0x212B

_WORD_PATTERN = r"[\p{L}\p{N}_]++"
_WORD_WITH_MARKS_PATTERN = r"[\p{L}\p{M}\p{N}_]++"


@cache
def accent_table() -> dict[str, str]:
    """Map each character whose canonical decomposition starts with an ASCII letter to that letter."""
    base_chars = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0x80, _MAX_ACCENTED_CODE_POINT + 1)
    }
    return {
        char: base
        for char, base in base_chars.items()
        if base.isascii() and base.isalpha()
    }


def fold_accents(
    text: Column, extra_foldings: tuple[tuple[str, str], ...] = ()
) -> Column:
    """Fold the Latin letters of lowercase text to ASCII, leaving other scripts unchanged."""
    foldings = accent_table() | ASCII_FOLDINGS | dict(extra_foldings)
    single_char_foldings = {
        letter: replacement
        for letter, replacement in foldings.items()
        if len(replacement) == 1
    }
    folded = F.translate(
        text, "".join(single_char_foldings), "".join(single_char_foldings.values())
    )
    for letter in sorted(foldings.keys() - single_char_foldings.keys()):
        folded = F.replace(folded, F.lit(letter), F.lit(foldings[letter]))
    return folded


def normalize_term(text: Column | str) -> Column:
    """Lowercase and accent-fold text without tokenizing it, for patterns and range bounds compared with terms."""
    return fold_accents(F.lower(text))


@dataclass(frozen=True)
class Analyzer:
    """Tokenizes text into lowercase terms.

    A token is a run of letters, numbers and underscores that may continue across single ``joiners``. Stop
    words and tokens under ``min_length`` are dropped before accents are folded, so ``Ôn`` is kept as ``on``.

    Attributes:
        marks: whether combining marks count as letters instead of ending a token.
        spellings: additional ``(letter, replacement)`` pairs for accent folding.
        prepare: preprocessing function applied before tokenization.
    """

    joiners: str = "."
    stop_words: tuple[str, ...] = STOP_WORDS
    min_length: int = 2
    fold: bool = True
    marks: bool = False
    spellings: tuple[tuple[str, str], ...] = ()
    prepare: Callable[[Column | str], Column] | None = None

    def tokens(self, text: Column | str) -> Column:
        """Return the tokens of ``text`` without lowercasing, filtering or folding them."""
        word_pattern = _WORD_WITH_MARKS_PATTERN if self.marks else _WORD_PATTERN
        token_pattern = (
            f"{word_pattern}(?:[{re.escape(self.joiners)}]{word_pattern})*+"
            if self.joiners
            else word_pattern
        )
        return F.regexp_extract_all(
            self.prepare(text) if self.prepare else text, F.lit(token_pattern), 0
        )

    def terms(self, text: Column | str) -> Column:
        """Return the terms of ``text`` in order, including duplicates, or an empty array for null.

        The tokens are processed as one space-separated string, which avoids higher-order array functions and
        keeps the analysis within whole-stage codegen.
        """
        tokens = F.lower(F.concat_ws(" ", self.tokens(text)))
        drop_patterns = [re.escape(word) for word in self.stop_words]
        if self.min_length > 1:
            drop_patterns.append(f"[^ ]{{1,{self.min_length - 1}}}")
        if drop_patterns:
            # Most tokens are too long to match a drop pattern, so a lookahead skips them before the alternation.
            skip_length = max([self.min_length, *map(len, self.stop_words)]) + 1
            tokens = F.regexp_replace(
                tokens,
                rf"(?:^| )(?![^ ]{{{skip_length}}})(?:{'|'.join(drop_patterns)})(?= |\z)",
                "",
            )
        if self.fold:
            tokens = fold_accents(tokens, self.spellings)
        return F.array_remove(F.split(tokens, " "), "")


TITLE_ANALYZER = Analyzer()
ACCENT_PRESERVING_ANALYZER = Analyzer(fold=False)
COMBINED_ANALYZER = Analyzer(joiners=".'’", stop_words=(), min_length=1)


def occurrences(terms: Column | str, term: Column) -> Column:
    """Count the occurrences of ``term`` in an array of terms."""
    return F.size(terms) - F.size(F.array_remove(terms, term))


def character_ngrams(text: Column, size: int) -> Column:
    """Return all character n-grams of length ``size`` in order, including duplicates."""
    return F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{size}}}))."), 1)
