"""Learn bilingual term dictionaries from analysed translations.

Both methods pair the terms of a title with those of its translation. This produces only a few pairs per
document, and no step joins documents with each other.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from titlebridge.languages import LANG_PAIR_COLUMNS
from titlebridge.operators.joins import materialize_with_stats, prepare_for_skew_join
from titlebridge.operators.ranking import best
from titlebridge.scratch import materialize, materialize_with_count

SOURCE_TERM_KEY = [*LANG_PAIR_COLUMNS, "source_term"]
TERM_PAIR_KEY = [*LANG_PAIR_COLUMNS, "source_term", "target_term"]

# Maximum number of alignment cells (term pairs in a document) per source term that are sent to a single task.
MAX_WINDOW_CELLS = 500_000

_TERM_COLUMNS_BY_SIDE = {"source": "original_title_terms", "target": "translated_terms"}


def _distinct_term_sets(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by their term sets, keeping the count as ``copies`` and the lowest ``page_id`` as id."""
    return documents.groupBy(
        *LANG_PAIR_COLUMNS,
        F.array_distinct("original_title_terms").alias("source_terms"),
        F.array_distinct("translated_terms").alias("target_terms"),
    ).agg(F.count("*").alias("copies"), F.min("page_id").alias("page_id"))


def _explode_term_pairs(term_sets: DataFrame) -> DataFrame:
    by_source = term_sets.select(
        *LANG_PAIR_COLUMNS,
        "page_id",
        "copies",
        "target_terms",
        F.explode("source_terms").alias("source_term"),
    )
    return by_source.withColumn("target_term", F.explode("target_terms")).drop(
        "target_terms"
    )


def compute_term_associations(documents: DataFrame, min_together: int) -> DataFrame:
    """Return term pairs that co-occur in at least ``min_together`` documents, with their ``dice`` coefficient."""
    term_columns = {
        side: F.array_distinct(terms).alias(f"{side}_terms")
        for side, terms in _TERM_COLUMNS_BY_SIDE.items()
    }
    term_sets = materialize(
        documents.select(*LANG_PAIR_COLUMNS, *term_columns.values())
    )
    pairs, frequent_terms = term_sets, {}
    for side in term_columns:
        term_key = [*LANG_PAIR_COLUMNS, f"{side}_term"]
        by_term = term_sets.withColumn(
            f"{side}_term", F.explode(f"{side}_terms")
        ).groupBy(*term_key)
        frequencies = by_term.agg(F.count("*").alias(f"{side}_df"))
        frequent_terms[side] = materialize_with_stats(
            frequencies.filter(F.col(f"{side}_df") >= min_together)
        )
        # A pair cannot occur in more documents than either of its terms, so most pairs can be pruned before counting.
        pairs = frequent_terms[side].screen(
            pairs.withColumn(f"{side}_term", F.explode(f"{side}_terms")), term_key
        )
    candidates = (
        pairs.groupBy(*TERM_PAIR_KEY)
        .agg(F.count("*").alias("together"))
        .filter(F.col("together") >= min_together)
    )
    for side, terms in frequent_terms.items():
        candidates = candidates.join(terms.rows, [*LANG_PAIR_COLUMNS, f"{side}_term"])
    dice = 2 * F.col("together") / (F.col("source_df") + F.col("target_df"))
    return candidates.select(*TERM_PAIR_KEY, "together", dice.alias("dice"))


def term_lexicon(documents: DataFrame, min_together: int = 3) -> DataFrame:
    """Return the target term with the highest Dice coefficient for each language pair and source term."""
    return best(
        compute_term_associations(documents, min_together),
        SOURCE_TERM_KEY,
        [F.desc("dice"), "target_term"],
    )


def _normalise_with_windows(cells: DataFrame) -> DataFrame:
    """Add each cell's ``probability``: the total ``share`` of its term pair divided by that of its source term."""
    pair_total, source_total = (
        F.sum("share").over(Window.partitionBy(*key))
        for key in (TERM_PAIR_KEY, SOURCE_TERM_KEY)
    )
    return cells.repartition(*SOURCE_TERM_KEY).withColumn(
        "probability", pair_total / source_total
    )


def _normalise_with_joins(cells: DataFrame) -> DataFrame:
    """Like :func:`_normalise_with_windows`, but use joins for source terms with too many cells for one task."""
    pair_totals = materialize(
        cells.groupBy(*TERM_PAIR_KEY).agg(F.sum("share").alias("credit"))
    )
    source_totals = pair_totals.groupBy(*SOURCE_TERM_KEY).agg(
        F.sum("credit").alias("total")
    )
    probability = (F.col("credit") / F.col("total")).alias("probability")
    return cells.join(
        pair_totals.join(prepare_for_skew_join(source_totals), SOURCE_TERM_KEY).select(
            *TERM_PAIR_KEY, probability
        ),
        TERM_PAIR_KEY,
    )


def word_alignment(documents: DataFrame, iterations: int = 5) -> DataFrame:
    """Estimate the ``probability`` that a source term translates to a target term, using expectation maximisation.

    Implements IBM Model 1 (Brown et al., 1993) without the NULL word. A cell is one term pair in one document. Each
    iteration shuffles the cells twice: by document and target term (E-step), then by source term (M-step). Only
    for skewed source terms are the totals aggregated and joined back.
    """
    term_sets = materialize(_distinct_term_sets(documents))
    by_source = term_sets.withColumn("source_term", F.explode("source_terms")).groupBy(
        *SOURCE_TERM_KEY
    )
    skew_flags = by_source.agg(
        (F.sum(F.size("target_terms")) > MAX_WINDOW_CELLS).alias("common")
    )
    skewed_terms, num_skewed_terms = materialize_with_count(skew_flags.filter("common"))
    cells = (
        _explode_term_pairs(term_sets)
        .join(skewed_terms, SOURCE_TERM_KEY, "left")
        .withColumn("probability", F.lit(1.0))
    )
    target_window = Window.partitionBy("page_id", "target_term", *LANG_PAIR_COLUMNS)
    is_skewed = F.col("common").isNotNull()
    expected_count = (
        F.col("copies")
        * F.col("probability")
        / F.sum("probability").over(target_window)
    )
    for _ in range(iterations):
        weighted_cells = cells.withColumn("share", expected_count).drop("probability")
        if num_skewed_terms:
            weighted_cells = materialize(weighted_cells)
            cells = _normalise_with_windows(
                weighted_cells.filter(~is_skewed)
            ).unionByName(_normalise_with_joins(weighted_cells.filter(is_skewed)))
        else:
            cells = _normalise_with_windows(weighted_cells)
    return cells.groupBy(*TERM_PAIR_KEY).agg(F.max("probability").alias("probability"))
