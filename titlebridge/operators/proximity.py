"""Ordered proximity search, implemented by intersecting the position lists of the title index.

Candidate pages containing all query terms are found through the rarest term, and term positions are fetched only
for those pages. Working backwards from the last term, a position is kept if the next term has a remaining position
within the allowed gap after it. The remaining positions of the first term are the match start positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.keys import digest
from titlebridge.operators import matching
from titlebridge.operators.indexing import Index
from titlebridge.operators.joins import materialize_with_stats, prepare_for_skew_join
from titlebridge.scratch import materialize

MAX_GAP = 2


def _starts(gap: Column) -> Column:
    """Return the ``positions`` where ``phrase`` starts, allowing up to ``gap`` tokens between consecutive terms."""

    def match_preceding_term(next_positions: Column, term: Column) -> Column:
        allowed_ranges = F.transform(
            next_positions,
            lambda pos: F.sequence(F.greatest(pos - gap, F.lit(0)) - 1, pos - 1),
        )
        return F.array_intersect(
            F.element_at("positions", term), F.flatten(allowed_ranges)
        )

    last_term_positions = F.element_at("positions", F.element_at("phrase", -1))
    return F.aggregate(
        F.slice(F.reverse("phrase"), 2, F.size("phrase")),
        last_term_positions,
        match_preceding_term,
    )


def search_proximity(
    queries: DataFrame, index: Index, max_gap: int = MAX_GAP
) -> DataFrame:
    """Join each ``lang, search_text`` row to the pages containing its terms in order, at most ``max_gap`` apart.

    Adds ``page_id``, the smallest ``gap`` at which the page matches, the ``first_pos`` and number of ``occurrences``
    of matches at that gap, and the page's BM25 ``score``. With ``max_gap=0`` this is a phrase search. Repeated terms
    are significant, queries with no terms return no rows, and identical queries are evaluated once.
    """
    if max_gap < 0:
        raise ValueError("the gap must not be negative")
    tokenized = queries.withColumn("phrase", index.analyzer.terms("search_text"))
    tokenized = matching.with_search_key(
        tokenized.withColumn("wanted", matching.with_unit_boosts(F.col("phrase"))),
        index,
    )
    searches = materialize(tokenized.withColumn("phrase_key", digest("lang", "phrase")))

    candidates = matching.match_all_terms(searches, index).join(
        searches.select("search_key", "wanted").distinct(), "search_key"
    )
    posting_keys = materialize_with_stats(
        candidates.select(
            "search_key",
            "lang",
            "page_id",
            "score",
            F.explode("wanted.term").alias("term"),
        )
    )
    postings = index.fetch(posting_keys, index.postings, ["page_id", "term", "lang"])
    positions_by_term = F.map_from_entries(
        F.collect_list(F.struct("term", "positions"))
    ).alias("positions")
    page_positions = postings.groupBy("search_key", "page_id", "score").agg(
        positions_by_term
    )

    gaps = F.sequence(
        F.lit(0),
        F.least(F.lit(max_gap), F.array_max(F.flatten(F.map_values("positions")))),
    )
    starts_by_gap = F.transform(
        gaps, lambda gap: F.struct(gap.alias("gap"), _starts(gap).alias("starts"))
    )
    min_gap_match = F.slice(
        F.filter(starts_by_gap, lambda entry: F.size(entry["starts"]) > 0), 1, 1
    )
    phrases = prepare_for_skew_join(
        searches.select("search_key", "phrase_key", "phrase").distinct()
    )
    matches = page_positions.join(phrases, "search_key").select(
        "phrase_key", "page_id", "score", F.inline(min_gap_match)
    )
    match_stats = F.get("starts", 0).alias("first_pos"), F.size("starts").alias(
        "occurrences"
    )
    return searches.join(matches, "phrase_key").select(
        *queries.columns, "page_id", "gap", *match_stats, "score"
    )
