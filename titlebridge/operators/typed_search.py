"""Phrase, wildcard, prefix, range and weighted title searches. Each function handles the searches of one ``kind``.

Every match has a BM25 ``score``. When any of several terms can match, the highest term score is used. Passing ``k``
lets a function prune pages that cannot rank in the top ``k``, as well as terms that do not affect a score.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.text import TITLE_ANALYZER, normalize_term
from titlebridge.operators import matching, permuterm
from titlebridge.operators.champions import score_postings
from titlebridge.operators.indexing import Index
from titlebridge.operators.joins import materialize_with_stats, prepare_for_skew_join
from titlebridge.operators.matching import TITLE_BM25, TOP_HITS
from titlebridge.operators.proximity import search_proximity
from titlebridge.operators.range_join import range_join
from titlebridge.operators.ranking import top_k_per_group
from titlebridge.scratch import run_concurrently, materialize

_ID_BLOCK_BITS = 8


def _filter_by_kind(searches: DataFrame, kind: str) -> DataFrame:
    return searches.filter(F.col("kind") == kind)


def search_phrases(searches: DataFrame, index: Index) -> DataFrame:
    """Find pages containing the phrase's terms consecutively, with the first match position and the match count."""
    phrases = _filter_by_kind(searches, "phrase").select(
        "search_id", "lang", "search_text"
    )
    return search_proximity(phrases, index, max_gap=0).drop(
        "lang", "search_text", "gap"
    )


def _match_wildcard_terms(patterns: DataFrame, index: Index) -> DataFrame:
    """Return the vocabulary rows matching each distinct pattern, building permuterm rotations if the index has none."""
    if index.rotations is None:
        rotations = materialize(permuterm.build_rotation_table(index.vocabulary))
    else:
        rotations = index.dictionary("rotations")
    matched_terms = materialize_with_stats(
        permuterm.match_wildcard_terms(patterns, rotations)
    )
    return index.fetch(matched_terms, index.vocabulary, ["term", "lang"]).select(
        "lang", "pattern", "term", "df", "shards"
    )


def search_wildcards(
    searches: DataFrame, index: Index, k: int | None = None
) -> DataFrame:
    """Find pages with a term matching a wildcard pattern (``*`` and ``?``), along with the matched terms."""
    queries = _filter_by_kind(searches, "wildcard").select(
        "search_id", "lang", normalize_term("search_text").alias("pattern")
    )
    terms = _match_wildcard_terms(queries.select("lang", "pattern").distinct(), index)
    postings_by_page = score_postings(terms, index, k).groupBy(
        "lang", "pattern", "page_id"
    )
    matches = postings_by_page.agg(
        F.sort_array(F.collect_list("term")).alias("matched_terms"),
        F.max("share").alias("score"),
    )
    return queries.join(matches, ["lang", "pattern"]).select(
        "search_id", "page_id", "matched_terms", "score"
    )


def search_prefixes(searches: DataFrame, index: Index) -> DataFrame:
    """Find pages with a term that starts with the search prefix.

    A rare completion is no more likely to be the intended one, so all completions use the document frequency of the
    most common one. Each score is scaled by the fraction of the term the prefix covers, which ranks exact matches first.
    """
    pattern = F.concat(normalize_term("search_text"), F.lit("*")).alias("pattern")
    queries = _filter_by_kind(searches, "prefix").select("search_id", "lang", pattern)
    terms = materialize(
        _match_wildcard_terms(queries.select("lang", "pattern").distinct(), index)
    )
    max_doc_freqs = prepare_for_skew_join(
        terms.groupBy("lang", "pattern").agg(F.max("df").alias("df"))
    )
    weighted_queries = queries.join(max_doc_freqs, ["lang", "pattern"])
    prefix_ratio = ((F.length("pattern") - 1) / F.length("term")).alias("typed_share")
    completions = (
        terms.drop("df")
        .join(weighted_queries, ["lang", "pattern"])
        .select("*", prefix_ratio)
        .drop("pattern")
    )
    postings_by_page = score_postings(completions, index).groupBy(
        "search_id", "page_id"
    )
    return postings_by_page.agg(
        F.max(F.col("share") * F.col("typed_share")).alias("score")
    )


def search_term_ranges(
    searches: DataFrame, index: Index, k: int | None = None
) -> DataFrame:
    """Find pages with a term in the search range, along with the smallest matching term and the matching term count."""
    range_key = ["lang", "low", "high"]
    queries = _filter_by_kind(searches, "term_range").select(
        "search_id",
        "lang",
        normalize_term("term_from").alias("low"),
        normalize_term("term_to").alias("high"),
    )
    vocabulary = index.vocabulary.select("lang", "term", "df", "shards")
    terms = range_join(
        queries.select(*range_key).distinct(), vocabulary, ["lang"], "term"
    )
    matches = (
        score_postings(terms, index, k)
        .groupBy(*range_key, "page_id")
        .agg(
            F.min("term").alias("first_term"),
            F.count("*").cast("int").alias("terms_inside"),
            F.max("share").alias("score"),
        )
    )
    return queries.join(matches, range_key).select(
        "search_id", "page_id", "first_term", "terms_inside", "score"
    )


def _id_block_key(id_col: str) -> Column:
    """Return the key of the block of consecutive ids containing an id, as a string that preserves numeric order."""
    block = F.shiftright(id_col, _ID_BLOCK_BITS) + F.lit(1 << (63 - _ID_BLOCK_BITS))
    return F.lpad(F.hex(block), (64 - _ID_BLOCK_BITS) // 4, "0")


def search_id_ranges(
    searches: DataFrame, index: Index, k: int | None = None
) -> DataFrame:
    """Find indexed pages with an id in the search range. Only non-empty id blocks are joined, even for wide ranges."""
    queries = _filter_by_kind(searches, "id_range").select(
        "search_id",
        "lang",
        "id_from",
        "id_to",
        _id_block_key("id_from").alias("low"),
        _id_block_key("id_to").alias("high"),
    )
    pages = index.documents.select(
        "lang", "page_id", "title", _id_block_key("page_id").alias("block")
    )
    blocks = range_join(
        queries, pages.select("lang", "block").distinct(), ["lang"], "block"
    )
    if k is not None:
        # k + 1 blocks are enough: only the first block can have no pages in range while later blocks do.
        blocks = top_k_per_group(blocks, ["search_id"], ["block"], k + 1, "block_rank")
    in_range = F.col("page_id").between(F.col("id_from"), F.col("id_to"))
    matches = blocks.join(pages, ["lang", "block"]).filter(in_range)
    return matches.select("search_id", "page_id", "title", F.lit(0.0).alias("score"))


def prepare_weighted_searches(searches: DataFrame, index: Index) -> DataFrame:
    """Return weighted searches with their ``wanted`` terms and ``search_key``, keeping the highest boost per term."""
    boost = F.when(F.abs("boost") < float("inf"), F.col("boost")).otherwise(1.0)
    terms = (
        _filter_by_kind(searches, "weighted")
        .select("search_id", "lang", F.inline("boosts"))
        .select(
            "search_id",
            "lang",
            boost.alias("boost"),
            F.explode(TITLE_ANALYZER.terms("word")).alias("term"),
        )
        .groupBy("search_id", "lang", "term")
        .agg(F.max("boost").alias("boost"))
    )
    query_terms = F.sort_array(F.collect_list(F.struct("term", "boost"))).alias(
        "wanted"
    )
    return matching.with_search_key(
        terms.groupBy("search_id", "lang").agg(query_terms), index
    )


def search_weighted(searches: DataFrame, index: Index, k: int = TOP_HITS) -> DataFrame:
    """Find the top ``k`` pages containing all search terms, multiplying each term's score contribution by its boost."""
    queries = prepare_weighted_searches(searches, index)
    hits = matching.rank_all_terms(queries, index, TITLE_BM25, k)
    return (
        queries.select("search_id", "search_key")
        .join(prepare_for_skew_join(hits), "search_key")
        .select("search_id", "hit_rank", "page_id", "score")
    )


def run_typed_searches(searches: DataFrame, index: Index) -> DataFrame:
    """Run the phrase, wildcard, range and weighted searches and return ``search_id, page_id`` for every match."""
    search_fns = (
        search_phrases,
        search_wildcards,
        search_term_ranges,
        search_id_ranges,
        search_weighted,
    )
    results = run_concurrently(
        searches.sparkSession,
        *(partial(search_fn, searches, index) for search_fn in search_fns)
    )
    return reduce(
        DataFrame.unionByName,
        (matches.select("search_id", "page_id") for matches in results),
    )
