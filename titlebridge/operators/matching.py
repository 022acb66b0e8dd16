"""Batch matching of searches against an inverted index, with BM25 ranking.

A search is a row with the index's scope columns and ``wanted``, an array of its terms and their boosts. Five
optimizations avoid joining every search to the postings of all its terms:

* Identical searches are deduplicated by ``search_key`` and evaluated once.
* A *probe* reads only the postings of its rarest (anchor) term, and checks its other terms against those postings.
* An any-term search over terms t1..tn, rarest first, is split into the probes ti..tn. A document belongs to the
  probe anchored on the rarest term it contains. Probes made up only of common terms are shared by all searches
  with that suffix, so a common term's postings are not reread for every search that uses it.
  Total probe size is quadratic in the search length, so very long searches are scored term-at-a-time instead.
* When ranking, a multi-term probe joins only to titles that also contain a second of its terms. The top titles for
  a single term are computed once and shared by all searches with that term.
* For top-1 searches, the few titles that contain a rare term are scored first. Common-term probes that cannot
  reach the best of those scores are then pruned, as in MaxScore (Turtle and Flood, 1995).

The postings of a long title do not store its other terms, so long titles are also scored term-at-a-time. That step
is skipped when the vocabulary shows that no search can match a long title.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.keys import digest
from titlebridge.functions.text import occurrences
from titlebridge.operators.indexing import (
    Index,
    document_generation,
    may_occur_in_long_titles,
    is_long_title,
    join_postings,
)
from titlebridge.operators.joins import (
    MeasuredTable,
    materialize_with_stats,
    prepare_for_skew_join,
)
from titlebridge.operators.ranking import top_k_per_group
from titlebridge.scratch import materialize, materialize_with_metrics

TOP_HITS = 10

# Scores are rounded to this many decimals for comparison, so floating-point error never affects the ranking.
SCORE_DECIMALS = 6

MAX_PROBE_TERMS = 500

# A probe is replicated once per non-anchor term, so probes with more terms than this join on the anchor term alone.
MAX_PAIRED_TERMS = 24

# Maximum document frequency at which a term is considered rare.
MAX_RARE_DF = 64


@dataclass(frozen=True)
class Bm25:
    """BM25 (Robertson and Zaragoza, 2009). ``idf`` maps document frequency and document count to a term weight."""

    idf: Callable[[Column, Column], Column]
    k1: float = 1.2
    b: float = 0.75

    def weighted(
        self, weight: Column, tf: Column, length: Column | None = None
    ) -> Column:
        """Return the score contribution of a weighted term that occurs ``tf`` times in a title of ``length`` terms."""
        length = F.col("length") if length is None else length
        length_norm = self.k1 * (1 - self.b + self.b * length / F.col("mean_terms"))
        return weight * tf * (self.k1 + 1) / (tf + length_norm)

    def share(self, term: Column, tf: Column) -> Column:
        """Return the score contribution of ``term``, looking up its weight in the probe's ``weights``."""
        return self.weighted(F.element_at("weights", term), tf)

    def score(self) -> Column:
        """Return the score of a title's ``terms`` given the probe's ``weights``."""
        return F.aggregate(
            _shared_terms(),
            F.lit(0.0),
            lambda acc, term: acc + self.share(term, occurrences("terms", term)),
        )

    def ceiling(self) -> Column:
        """Return a score upper bound for the ``known`` terms, each occurring at most ``max_tf`` times.

        The terms must be sorted by descending weight. The best possible title contains a prefix of them and no
        other terms, which would only increase its length.
        """

        def add_term(acc: Column, weight: Column) -> Column:
            total_weight = acc["total"] + weight
            tf = F.col("max_tf")
            max_score = F.greatest(
                acc["best"], self.weighted(total_weight, tf, tf + acc["terms"])
            )
            return F.struct(
                (acc["terms"] + 1).alias("terms"),
                total_weight.alias("total"),
                max_score.alias("best"),
            )

        initial = F.struct(
            F.lit(0).alias("terms"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
        )
        return F.aggregate("known.weight", initial, add_term)["best"]


TITLE_BM25 = Bm25(lambda df, n: F.log(n / (df + 1)) + 1)
COMBINED_BM25 = Bm25(lambda df, n: F.log(1 + (n - df + 0.5) / (df + 0.5)))


def with_unit_boosts(terms: Column) -> Column:
    """Build the ``wanted`` array of an unboosted search: its distinct terms, each with boost 1."""
    return F.transform(
        F.array_sort(F.array_distinct(terms)),
        lambda term: F.struct(term.alias("term"), F.lit(1.0).alias("boost")),
    )


def with_search_key(searches: DataFrame, index: Index) -> DataFrame:
    """Add ``search_key``, which is shared by identical searches and keys all results in this module."""
    return searches.withColumn("search_key", digest(*index.scope, "wanted"))


def _look_up_terms(
    searches: DataFrame, index: Index, model: Bm25, *extra_aggs: Column
) -> DataFrame:
    """Return each distinct search's term count (``size``), ``known`` terms (rarest first) and any ``extra_aggs``."""
    # With a plain inline, Spark would tokenize every text twice, the first time just to check that it has terms.
    terms = searches.select(
        "search_key",
        *index.scope,
        F.size("wanted").alias("size"),
        F.inline_outer("wanted"),
    )
    # Small enough to broadcast: one row per main language or title field.
    corpus_stats = F.broadcast(index.corpus)
    terms = terms.distinct()
    join_keys = ["term", index.collection]
    if index.stored:
        indexed_terms = index.fetch(
            materialize_with_stats(terms), index.vocabulary, join_keys
        )
    else:
        indexed_terms = terms.join(prepare_for_skew_join(index.vocabulary), join_keys)
    known_terms = indexed_terms.join(corpus_stats, index.collection)
    weight = F.col("boost") * model.idf(F.col("df"), F.col("documents"))
    return known_terms.groupBy("search_key", *index.scope, "size", "mean_terms").agg(
        F.sort_array(
            F.collect_list(F.struct("df", "term", "shards", weight.alias("weight")))
        ).alias("known"),
        F.bool_or(may_occur_in_long_titles("shards")).alias("meets_long_titles"),
        *extra_aggs,
    )


def _all_terms_known() -> Column:
    return F.size("known") == F.col("size")


def _with_anchor_term(probes: DataFrame) -> DataFrame:
    """Replace each probe's ``known`` array with its first term as the anchor ``term`` and a map of all ``weights``."""
    rarest_term = F.col("known")[0]
    weights = F.map_from_arrays("known.term", "known.weight")
    anchor_cols = {name: rarest_term[name] for name in ("term", "df", "shards")}
    return probes.withColumns(anchor_cols | {"weights": weights}).drop("known")


def _join_probe_postings(anchored: MeasuredTable, index: Index) -> DataFrame:
    """Join each probe to its anchor term's postings, excluding long titles, and add each title's ``terms``."""
    postings = join_postings(anchored, index.narrowed(postings=~is_long_title()))
    return postings.withColumn("terms", F.split("wording", " "))


def _shared_terms() -> Column:
    return F.array_intersect(F.map_keys("weights"), "terms")


def _score_term_at_a_time(
    search_terms: DataFrame, index: Index, model: Bm25, long_titles: bool
) -> DataFrame:
    """Compute ``score`` and ``has_all`` for titles matching any search term: either long titles or all the others."""
    terms = search_terms.select(
        "search_key",
        *index.scope,
        "size",
        "mean_terms",
        F.explode("known").alias("known"),
    )
    if long_titles:
        terms = terms.filter(may_occur_in_long_titles("known.shards"))
    filtered_index = index.narrowed(
        postings=is_long_title() if long_titles else ~is_long_title()
    )
    postings = join_postings(
        materialize_with_stats(
            _with_anchor_term(terms.withColumn("known", F.array("known")))
        ),
        filtered_index,
    )
    score = F.sum(model.share(F.col("term"), F.col("tf")))
    has_all = F.count("*") == F.col("size")
    by_document = postings.groupBy("search_key", *index.scope, "page_id", "size")
    return by_document.agg(score.alias("score"), has_all.alias("has_all"))


def _split_by_length(
    searches: DataFrame, index: Index, model: Bm25, *extra_aggs: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Return the known terms of regular-length searches, and any scored matches involving a long search or title."""
    is_long_search = F.size("known") > MAX_PROBE_TERMS
    may_match_long_titles = F.col("meets_long_titles")
    search_terms, long_search_count, long_title_search_count = materialize_with_metrics(
        _look_up_terms(searches, index, model, *extra_aggs),
        F.count_if(is_long_search),
        F.count_if(may_match_long_titles),
    )
    matches = []
    if long_search_count:
        matches.append(
            _score_term_at_a_time(
                search_terms.filter(is_long_search), index, model, long_titles=False
            )
        )
    if long_title_search_count:
        matches.append(
            _score_term_at_a_time(
                search_terms.filter(may_match_long_titles),
                index,
                model,
                long_titles=True,
            )
        )
    return search_terms.filter(~is_long_search), (
        reduce(DataFrame.unionByName, matches) if matches else None
    )


def _probe_in_pairs(anchored: DataFrame, index: Index) -> DataFrame:
    """Like :func:`_join_probe_postings`, but may skip titles that match only the anchor term of a multi-term probe."""
    other_terms = F.array_remove(F.map_keys("weights"), F.col("term"))
    no_partner = F.lit([""])
    probe_partners = F.when(
        F.size("weights").between(2, MAX_PAIRED_TERMS), other_terms
    ).otherwise(no_partner)
    paired_probes = materialize_with_stats(
        anchored.withColumn("partner", F.explode(probe_partners))
    )
    title_partners = F.array_union(
        no_partner, F.array_remove(F.split("wording", " "), F.col("term"))
    )
    postings = index.postings.filter(~is_long_title()).withColumn(
        "partner", F.explode(title_partners)
    )
    matches = join_postings(paired_probes, replace(index, postings=postings), "partner")
    is_first_match = (F.col("partner") == "") | (
        F.col("partner") == F.get(_shared_terms(), 1)
    )
    return matches.withColumn("terms", F.split("wording", " ")).filter(is_first_match)


def _split_into_probes(
    search_terms: DataFrame,
    index: Index,
    singles: bool = False,
    useful: Column | str = "true",
) -> tuple[DataFrame, DataFrame]:
    """Split any-term searches into probes, returning the search-to-probe mapping and the distinct probes.

    Only probes that satisfy the ``useful`` predicate are kept. With ``singles``, each term also gets its own probe.
    """
    lengths = F.array(
        F.size("known") - F.col("start") + 1, *([F.lit(1)] if singles else [])
    )
    probes = (
        search_terms.withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size("known")))
        )
        .withColumn("taken", F.explode(F.array_distinct(lengths)))
        .withColumn("known", F.slice("known", F.col("start"), F.col("taken")))
        .filter(useful)
        .withColumn("probe_key", digest(*index.scope, "known.term"))
    )
    distinct_probes = probes.select(
        "probe_key", *index.scope, "mean_terms", "known"
    ).distinct()
    probe_mapping = probes.select(
        "search_key", "probe_key", _all_terms_known().alias("whole")
    )
    return probe_mapping, _with_anchor_term(distinct_probes)


def _best_hits(scored: DataFrame, index: Index, key: str, k: int) -> DataFrame:
    """Return the top ``k`` documents per ``key``, ranked separately per generation if the index has several."""
    order_by = [F.round("score", SCORE_DECIMALS).desc(), "page_id"]
    partition_by = [key, document_generation()] if index.generations > 1 else [key]
    return top_k_per_group(
        scored.select(key, *index.scope, "page_id", "score"),
        partition_by,
        order_by,
        k,
        "hit_rank",
    )


def _deduplicate_ties(scored: DataFrame, index: Index, key: str) -> DataFrame:
    """Keep the lowest ``page_id`` for each ``key`` and score. Unlike ranking, this does not require a sort."""
    return scored.groupBy(key, *index.scope, "score").agg(
        F.min("page_id").alias("page_id")
    )


def _best_by_rare_terms(
    search_terms: DataFrame, index: Index, model: Bm25
) -> tuple[DataFrame, DataFrame]:
    """Return each search's top hit containing a rare term, and its common terms with that score as ``to_beat``."""
    anchors = search_terms.select(
        "*", F.posexplode("known.df").alias("start", "df")
    ).filter(F.col("df") <= MAX_RARE_DF)
    suffix = F.slice("known", F.col("start") + 1, F.size("known")).alias("known")
    probes = materialize_with_stats(
        _with_anchor_term(
            anchors.select("search_key", *index.scope, "mean_terms", suffix)
        )
    )
    scored = _join_probe_postings(probes, index).withColumn("score", model.score())
    rare_hits = materialize(_best_hits(scored, index, "search_key", 1).drop("hit_rank"))
    common_terms = search_terms.withColumn(
        "known", F.filter("known", lambda term: term["df"] > MAX_RARE_DF)
    )
    thresholds = rare_hits.select("search_key", F.col("score").alias("to_beat"))
    return rare_hits, common_terms.filter(F.size("known") > 0).join(
        thresholds, "search_key", "left"
    )


def _best_with_any_term(searches: DataFrame, index: Index, model: Bm25) -> DataFrame:
    """Top-1 fast path of :func:`rank_any_term`, which uses the best rare-term score to prune most other candidates."""
    search_terms, long_matches = _split_by_length(
        searches, index, model, F.max(F.col("cf") - F.col("df") + 1).alias("max_tf")
    )
    rare_hits, common_terms = _best_by_rare_terms(search_terms, index, model)
    can_reach_threshold = F.col("to_beat").isNull() | (
        model.ceiling() >= F.col("to_beat") - 2 * 10.0**-SCORE_DECIMALS
    )
    probe_mapping, probes = _split_into_probes(
        common_terms, index, singles=True, useful=can_reach_threshold
    )
    scored = _deduplicate_ties(
        _probe_in_pairs(probes, index).withColumn("score", model.score()),
        index,
        "probe_key",
    )
    common_hits = probe_mapping.join(
        prepare_for_skew_join(_best_hits(scored, index, "probe_key", 1)), "probe_key"
    )
    candidate_dfs = (
        hits.select(*rare_hits.columns)
        for hits in (rare_hits, common_hits, long_matches)
        if hits is not None
    )
    candidates = reduce(DataFrame.union, candidate_dfs).repartition("search_key")
    return _best_hits(
        _max_score_per_document(candidates, index), index, "search_key", 1
    )


def _max_score_per_document(candidates: DataFrame, index: Index) -> DataFrame:
    """Deduplicate each search's documents, keeping the highest score from any probe."""
    return candidates.groupBy("search_key", *index.scope, "page_id").agg(
        F.max("score").alias("score")
    )


def match_all_terms(
    searches: DataFrame, index: Index, model: Bm25 = TITLE_BM25
) -> DataFrame:
    """Return ``search_key, page_id, terms, score`` for every page in a title index containing all search terms."""
    fully_known = _look_up_terms(searches, index, model).filter(_all_terms_known())
    page_key = [*index.scope, "page_id"]
    probes = materialize_with_stats(
        _with_anchor_term(fully_known), F.count_if("meets_long_titles")
    )
    matching_postings = _join_probe_postings(probes, index).filter(
        F.size(_shared_terms()) == F.size("weights")
    )
    matches = matching_postings.select(
        "search_key", *page_key, "terms", model.score().alias("score")
    )
    if not any(probes.figures):
        return matches
    long_matches = _score_term_at_a_time(
        fully_known.filter("meets_long_titles"), index, model, long_titles=True
    ).filter("has_all")
    return matches.unionByName(
        materialize_with_stats(long_matches)
        .join(index.documents, page_key)
        .select(*matches.columns)
    )


def rank_all_terms(
    searches: DataFrame, index: Index, model: Bm25, k: int = TOP_HITS
) -> DataFrame:
    """Return ``search_key, page_id, score, hit_rank`` for the top ``k`` documents containing all search terms."""
    return _best_hits(match_all_terms(searches, index, model), index, "search_key", k)


def rank_any_term(
    searches: DataFrame, index: Index, model: Bm25, k: int = TOP_HITS
) -> DataFrame:
    """Return ``search_key, page_id, score, hit_rank`` for the top ``k`` documents containing any search term.

    Searches must be unboosted. The result is exact: a document gets its full score in its own probe and a lower one
    in any other, so anything that outranks it within its own probe also outranks it overall. A document that
    matches only one term belongs to that term's single-term probe.
    """
    if k == 1 and index.generations == 1:
        return _best_with_any_term(searches, index, model)
    search_terms, long_matches = _split_by_length(searches, index, model)
    probe_mapping, probes = _split_into_probes(search_terms, index, singles=True)
    probe_hits = _best_hits(
        _probe_in_pairs(probes, index).withColumn("score", model.score()),
        index,
        "probe_key",
        k,
    )
    # Collect each probe's few top hits into one row, then merge the hits of a search's probes in a single shuffle.
    hits = F.collect_list(F.struct("page_id", "score")).alias("hits")
    hit_lists = probe_mapping.join(
        prepare_for_skew_join(probe_hits.groupBy("probe_key", *index.scope).agg(hits)),
        "probe_key",
    )
    candidates = hit_lists.repartition("search_key").select(
        "search_key", *index.scope, F.inline("hits")
    )
    scored = _max_score_per_document(candidates, index)
    if long_matches is not None:
        scored = scored.unionByName(long_matches.select(*scored.columns))
    return _best_hits(scored, index, "search_key", k)


def count_matches(searches: DataFrame, index: Index) -> DataFrame:
    """Return the ``all_terms_pages`` and ``any_term_pages`` counts for each ``search_key`` with at least one match."""
    search_terms, long_matches = _split_by_length(searches, index, TITLE_BM25)
    probe_mapping, probes = _split_into_probes(search_terms, index)
    matches = _join_probe_postings(materialize_with_stats(probes), index)
    # Count each document once, in the probe anchored on its most common term, where it matches exactly one term.
    probe_counts = matches.groupBy("probe_key").agg(
        F.count_if(F.size(_shared_terms()) == F.size("weights")).alias("with_all"),
        F.count_if(F.size(_shared_terms()) == 1).alias("any_term_pages"),
    )
    all_terms_pages = (
        F.when(F.col("whole"), F.col("with_all")).otherwise(0).alias("all_terms_pages")
    )
    counts = probe_mapping.join(
        prepare_for_skew_join(probe_counts), "probe_key"
    ).select("search_key", all_terms_pages, "any_term_pages")
    if long_matches is not None:
        counts = counts.union(
            long_matches.select("search_key", F.col("has_all").cast("int"), F.lit(1))
        )
    return counts.groupBy("search_key").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
