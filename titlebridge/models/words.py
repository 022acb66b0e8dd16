"""Word-level and letter-level alignment between languages, learned from the titles of linked articles."""

from collections.abc import Sequence
from difflib import SequenceMatcher
from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.text import fold_accents
from titlebridge.functions.titles import display_title, is_article
from titlebridge.languages import MAIN_LANGS, LANG_PAIR_COLUMNS, Langs
from titlebridge.operators.backlinks import audited_links
from titlebridge.operators.joins import prepare_for_skew_join
from titlebridge.operators.lexicon import TERM_PAIR_KEY, compute_term_associations
from titlebridge.operators.ranking import best
from titlebridge.scratch import materialize

# Word pairs with at least this spelling similarity are treated as cognates.
COGNATE_SIMILARITY_THRESHOLD = 0.5


def get_linked_articles(
    pages: DataFrame, links: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Return article links between main wikis that resolve to exactly one article, with its id and both titles."""
    articles = pages.where(is_article())
    by_title = articles.groupBy(
        F.col("lang").alias("target_lang"), F.col("title").alias("target_key")
    )
    title_counts = by_title.agg(
        F.min("page_id").alias("target_page_id"), F.count("*").alias("found")
    )
    unique_targets = prepare_for_skew_join(title_counts.where(F.col("found") == 1))
    return (
        audited_links(articles, links, main_langs)
        .join(unique_targets, ["target_lang", "target_key"])
        .select(
            *LANG_PAIR_COLUMNS,
            "page_id",
            "target_page_id",
            display_title("source_title").alias("original_title"),
            display_title("target_key").alias("translated"),
        )
    )


def align_terms(examples: DataFrame) -> DataFrame:
    """Return the term pairs in analysed :func:`get_linked_articles` rows that are mutual best matches.

    Spelling similarity, returned as ``likeness``, disambiguates rare words that co-occurrence alone cannot.
    """
    source = fold_accents(F.col("source_term"))
    target = fold_accents(F.col("target_term"))
    similarity = 1 - F.levenshtein(source, target) / F.greatest(
        F.length(source), F.length(target)
    )
    scored = materialize(
        compute_term_associations(examples, min_together=1).withColumn(
            "likeness", similarity
        )
    )
    score_desc = (F.col("dice") + F.col("likeness")).desc()
    forward = best(
        scored, ["source_term", *LANG_PAIR_COLUMNS], [score_desc, "target_term"]
    )
    backward = best(
        scored, ["target_term", *LANG_PAIR_COLUMNS], [score_desc, "source_term"]
    )
    return forward.join(backward, TERM_PAIR_KEY, "left_semi")


def letters_of(word: Column | str) -> Column:
    """Split a word into letters. A run of the same letter is one element, since it usually represents one sound."""
    return F.regexp_extract_all(word, F.lit(r"(.)\1*+"), 0)


def _align_letters(
    source: Sequence[str], target: Sequence[str]
) -> list[tuple[str, str]]:
    folded_source, folded_target = (
        [normalize("NFD", letter)[0] for letter in word] for word in (source, target)
    )
    edits = [("", "")] * (len(source) + 1)
    for tag, start, end, target_start, target_end in SequenceMatcher(
        None, folded_source, folded_target
    ).get_opcodes():
        old = source[start:end]
        new = target[target_start:target_end]
        if tag != "equal" and end == len(source):
            edits[-1] = ("", "".join(new))
        elif len(old) == len(new):
            edits[start:end] = zip(old, new)
        elif len(old):
            edits[start] = ("".join(old), "".join(new))
        elif start:
            edits[start - 1] = (source[start - 1], edits[start - 1][1] + "".join(new))
    return edits


def with_letter_edits(pairs: DataFrame) -> DataFrame:
    """Add ``changes``, the edits that turn ``source_term`` into ``target_term``. Duplicate pairs are aligned once.

    There is one ``old, new`` struct per source letter (see :func:`letters_of`), plus one for the end of the word. A
    changed suffix is assigned entirely to the end position, with empty ``old``, so that it is learned as one unit.
    """

    @F.pandas_udf("ARRAY<STRUCT<old: STRING, new: STRING>>")
    def align(sources: pd.Series, targets: pd.Series) -> pd.Series:
        return pd.Series(map(_align_letters, sources, targets))

    term_columns = ["source_term", "target_term"]
    differing_pairs = (
        pairs.select(*term_columns)
        .where(F.col("source_term") != F.col("target_term"))
        .distinct()
    )
    aligned = differing_pairs.withColumn(
        "changes", align(*map(letters_of, term_columns))
    )
    identity_edits = F.transform(
        F.array_append(letters_of("source_term"), ""),
        lambda letter: F.struct(letter.alias("old"), letter.alias("new")),
    )
    return pairs.join(aligned, term_columns, "left").withColumn(
        "changes", F.coalesce("changes", identity_edits)
    )
