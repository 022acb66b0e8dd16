"""Champion lists: the top-scoring postings of each term, for searches that expand to many terms.

Wildcard and range searches score a page by its best matching term. If a page is not in that term's champion list, every
page in the list also outranks it in the search. The champion lists therefore contain the top hits with exact scores.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.operators.indexing import (
    Index,
    may_occur_in_long_titles,
    join_postings,
)
from titlebridge.operators.joins import materialize_with_stats, prepare_for_skew_join
from titlebridge.operators.matching import SCORE_DECIMALS, TITLE_BM25, TOP_HITS
from titlebridge.operators.ranking import top_k_per_group

CHAMPION_LIST_SIZE = TOP_HITS

_TERM_KEY = ["term", "lang"]


def _with_term_score(postings: DataFrame, index: Index) -> DataFrame:
    term_score = TITLE_BM25.weighted(
        TITLE_BM25.idf(F.col("df"), F.col("documents")), F.col("tf")
    )
    # Safe to broadcast: the corpus table has one row per main language.
    return postings.join(F.broadcast(index.corpus), "lang").withColumn(
        "share", term_score
    )


def build_champion_lists(index: Index) -> DataFrame:
    """Return ``lang, term, champions`` for each vocabulary term; a champion is a ``page_id, tf, length`` struct."""
    scored = _with_term_score(
        index.postings.join(prepare_for_skew_join(index.vocabulary), _TERM_KEY), index
    )
    ranked = top_k_per_group(
        scored,
        _TERM_KEY,
        [F.round("share", SCORE_DECIMALS).desc(), "page_id"],
        CHAMPION_LIST_SIZE,
        "place",
    )
    champion_list = F.sort_array(F.collect_list(F.struct("page_id", "tf", "length")))
    return (
        ranked.groupBy(*_TERM_KEY)
        .agg(champion_list.alias("champions"))
        .select("lang", "term", "champions")
    )


def depends_on_mean_length() -> Column:
    """Match vocabulary rows whose champions can change with the mean title length, even if their postings do not.

    For any other term, either all postings are champions, or all have a term frequency of 1 and rank by length alone.
    """
    return (F.col("df") > CHAMPION_LIST_SIZE) & (
        (F.col("cf") > F.col("df")) | may_occur_in_long_titles("shards")
    )


def score_postings(terms: DataFrame, index: Index, k: int | None = None) -> DataFrame:
    """Return the postings of the given vocabulary rows, with each term's contribution to the page score as ``share``.

    If only the top ``k`` pages are needed and the index has champion lists of at least that size, read only those.
    """
    query_terms = materialize_with_stats(terms)
    if index.champions is None or k is None or k > CHAMPION_LIST_SIZE:
        return _with_term_score(join_postings(query_terms, index), index)
    champion_lists = index.fetch(query_terms, index.champions, _TERM_KEY)
    return _with_term_score(
        champion_lists.select(*terms.columns, F.inline("champions")), index
    )
