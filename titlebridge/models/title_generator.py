"""Generate a title, word by word, for an article that is missing in a target language.

Words seen in linked titles are translated with a lexicon. Other words are transliterated: each letter is replaced by
its most frequent substitution in the most specific context with enough training occurrences.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.functions.literals import literal_structs
from titlebridge.functions.text import Analyzer
from titlebridge.languages import LANG_PAIR_COLUMNS
from titlebridge.models.words import (
    COGNATE_SIMILARITY_THRESHOLD,
    align_terms,
    letters_of,
    with_letter_edits,
)
from titlebridge.operators.indexing import COMBINED_FIELDS, analyse_translations
from titlebridge.operators.lexicon import SOURCE_TERM_KEY
from titlebridge.operators.ranking import best, most_common
from titlebridge.scratch import materialize
from titlebridge.session import repartition_for_parallelism
from titlebridge.sources.outputs import publish, write_folder
from titlebridge.sources.schemas import LINK_KEY

_WORD_ANALYZER = Analyzer(joiners="", stop_words=(), min_length=1, fold=False)

# Context window sizes as (letters before, letters after), from least to most specific.
_CONTEXT_WINDOWS = ((0, 0), (0, 1), (0, 2), (1, 2))
_MIN_OCCURRENCES = 8

_CONTEXT_KEY = [*LANG_PAIR_COLUMNS, "specificity", "context"]


def _explode_letter_contexts(
    words: DataFrame, letter_values: Column, output_column: str
) -> DataFrame:
    """Return one row per word, position (``place``) and context window, with that element of ``letter_values``.

    Words are padded with a space on both sides, and the end of a word counts as an extra position.
    """
    before, after = F.col("before"), F.col("after")
    windows = [
        {"specificity": rank, "before": size[0], "after": size[1]}
        for rank, size in enumerate(_CONTEXT_WINDOWS)
    ]
    padded = letters_of(F.concat(F.lit(" "), "source_term", F.lit(" ")))
    context = F.array_join(
        F.slice("padded", F.col("place") + 2 - before, before + 1 + after), ""
    )
    return (
        repartition_for_parallelism(words, "source_term")
        .withColumn("padded", padded)
        .select(
            *SOURCE_TERM_KEY,
            "padded",
            F.posexplode(letter_values).alias("place", output_column),
        )
        .select(
            "*",
            F.inline(
                literal_structs(windows, "specificity INT, before INT, after INT")
            ),
        )
        .select(
            *SOURCE_TERM_KEY,
            "place",
            output_column,
            "specificity",
            context.alias("context"),
        )
    )


def _concat_in_order(segment: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("place", segment.alias("piece"))))[
            "piece"
        ],
        "",
    )


def train(examples: DataFrame, folder: str) -> None:
    """Train on :func:`titlebridge.models.words.get_linked_articles` rows and save the model to a new folder."""
    analysed = analyse_translations(
        examples, dict.fromkeys(COMBINED_FIELDS, _WORD_ANALYZER)
    )
    cognates = publish(align_terms(analysed), f"{folder}/lexicon").filter(
        F.col("likeness") >= COGNATE_SIMILARITY_THRESHOLD
    )
    rules = (
        _explode_letter_contexts(
            with_letter_edits(cognates), F.col("changes.new"), "new"
        )
        .groupBy(*_CONTEXT_KEY, "new")
        .count()
        .groupBy(*_CONTEXT_KEY)
        .agg(
            most_common("new", "count").alias("new"),
            (F.max("count") / F.sum("count")).alias("share"),
            F.sum("count").alias("sightings"),
        )
    )
    write_folder(
        rules.filter(F.col("sightings") >= _MIN_OCCURRENCES), f"{folder}/rules"
    )


class TitleGenerator:
    """Generates target-language titles using a model saved by :func:`train`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._lexicon = spark.read.parquet(f"{folder}/lexicon")
        self._rules = spark.read.parquet(f"{folder}/rules")

    def _translate_words(self, words: DataFrame) -> DataFrame:
        """Return ``target_term`` and ``confidence`` for all lexicon entries and for out-of-vocabulary ``words``."""
        # Discount rare pairs: a perfect association seen only once gets 80% confidence.
        confidence = F.col("dice") * F.col("together") / (F.col("together") + 0.25)
        known = self._lexicon.select(
            *SOURCE_TERM_KEY,
            "target_term",
            confidence.alias("confidence"),
            F.lit(False).alias("guessed"),
        )
        unknown = (
            words.filter(F.col("source_term").rlike(r"\A\p{L}+\z"))
            .distinct()
            .join(known, SOURCE_TERM_KEY, "left_anti")
        )
        letters = _explode_letter_contexts(
            unknown, F.array_append(letters_of("source_term"), ""), "letter"
        )
        candidate_rules = letters.join(self._rules, _CONTEXT_KEY, "left")
        best_rules = best(
            candidate_rules,
            ["source_term", *LANG_PAIR_COLUMNS, "place"],
            [F.col("new").isNull(), F.desc("specificity")],
        )
        transliterated = best_rules.groupBy(*SOURCE_TERM_KEY).agg(
            _concat_in_order(F.coalesce("new", "letter")).alias("target_term"),
            F.product(F.coalesce("share", F.lit(0.5))).alias("confidence"),
            F.lit(True).alias("guessed"),
        )
        return known.unionByName(transliterated)

    def propose(self, requests: DataFrame) -> DataFrame:
        """Add ``proposed_title, guessed_words, confidence`` to rows with a link key and a ``source_title``.

        Punctuation, numbers and initial capitals are preserved. A title's confidence is the minimum over its words.
        """
        segments = F.regexp_extract_all(
            "source_title", F.lit(r"[\p{L}\p{N}]++|[^\p{L}\p{N}]++"), 0
        )
        tokens = requests.select(
            *LINK_KEY, F.posexplode(segments).alias("place", "token")
        )
        tokens = materialize(tokens.withColumn("source_term", F.lower("token")))

        token = F.col("token")
        target_term = F.col("target_term")
        output_token = (
            F.when(
                target_term.isNull()
                | (target_term == "")
                | (target_term == F.col("source_term"))
                | ~token.rlike(r"\p{L}"),
                token,
            )
            .when(token.rlike(r"\A\p{Lu}"), F.initcap(target_term))
            .otherwise(target_term)
        )
        titles = (
            tokens.join(
                self._translate_words(tokens.select(*SOURCE_TERM_KEY)),
                SOURCE_TERM_KEY,
                "left",
            )
            .groupBy(*LINK_KEY)
            .agg(
                _concat_in_order(output_token).alias("proposed_title"),
                F.count_if("guessed").cast("int").alias("guessed_words"),
                F.round(F.coalesce(F.min("confidence"), F.lit(1.0)), 6).alias(
                    "confidence"
                ),
            )
        )
        return requests.join(titles, LINK_KEY)
