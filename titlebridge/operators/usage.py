"""Usage analytics from the request and pick logs: search quality, backend agreement, unmet demand and sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from titlebridge.languages import LANG_PAIR_COLUMNS
from titlebridge.operators.translations import SOURCE_PAGE_KEY, select_as_source_pages

SESSION_GAP = timedelta(minutes=30)


def get_relevance_labels(picks: DataFrame) -> DataFrame:
    """Return the distinct ``source_lang, page_id, query_id`` of pages that callers opened, as relevance labels."""
    return select_as_source_pages(picks, "query_id").dropna().distinct()


def compute_search_quality(
    requests: DataFrame, hits: DataFrame, picks: DataFrame
) -> DataFrame:
    """Compute title search ranking metrics per wiki, treating the pages that callers opened as relevant."""
    labels = get_relevance_labels(picks).join(
        requests, ["query_id", "source_lang"], "left_semi"
    )
    ranks_by_query = labels.join(hits, ["query_id", *SOURCE_PAGE_KEY], "left").groupBy(
        "query_id", "source_lang"
    )
    best_rank = F.col("best_rank")
    return (
        ranks_by_query.agg(F.min("hit_rank").alias("best_rank"))
        .groupBy(F.col("source_lang").alias("lang"))
        .agg(
            F.count("*").alias("judged"),
            F.count_if(best_rank == 1).alias("found_first"),
            F.count(best_rank).alias("found_top10"),
            F.avg(F.coalesce(1 / best_rank, F.lit(0.0))).alias("mean_reciprocal_rank"),
        )
    )


def compute_backend_agreement(
    title_results: DataFrame, combined_results: DataFrame
) -> DataFrame:
    """Compare the two backends per request: translation counts, their overlap and whether the top results match."""
    columns = ["query_id", "hit_rank", "source_title", "target_title"]
    is_title_backend = F.col("by_title")
    results = title_results.select(*columns, F.lit(True).alias("by_title")).unionByName(
        combined_results.select(*columns, F.lit(False).alias("by_title"))
    )
    title_pair = F.struct("source_title", "target_title")
    has_translation = F.col("target_title").isNotNull()
    backend_filters = (
        is_title_backend & has_translation,
        ~is_title_backend & has_translation,
    )
    title_set, combined_set = (
        F.collect_set(F.when(condition, title_pair)) for condition in backend_filters
    )
    title_best, combined_best = (
        F.min_by(title_pair, F.when(condition, F.col("hit_rank")))
        for condition in backend_filters
    )
    return results.groupBy("query_id").agg(
        F.size(title_set).alias("title_answers"),
        F.size(combined_set).alias("combined_answers"),
        F.size(F.array_intersect(title_set, combined_set)).alias("shared_answers"),
        (title_best == combined_best).alias("same_best"),
    )


def compute_unmet_demand(title_results: DataFrame) -> DataFrame:
    """Count requests and distinct callers for pages that were the top hit but lack the requested translation."""
    untranslated_hits = title_results.filter(
        (F.col("hit_rank") == 1) & F.col("target_title").isNull()
    )
    return untranslated_hits.groupBy(
        *LANG_PAIR_COLUMNS, "page_id", F.col("source_title").alias("title")
    ).agg(
        F.count("*").alias("requests"),
        F.count_distinct("caller_id").alias("callers"),
        F.max("requested_at").alias("last_requested_at"),
    )


def caller_activity(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate deduplicated requests by caller, query text and time ``slot``. A slot never spans two sessions."""
    slot = F.floor(F.unix_seconds("requested_at") / gap.total_seconds()).alias("slot")
    return (
        requests.filter(F.col("caller_id").isNotNull())
        .groupBy("caller_id", slot, "query_text")
        .agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            F.count("*").alias("requests"),
        )
    )


def aggregate_time_span(activity: DataFrame, *key: str) -> DataFrame:
    """Return the earliest ``first_at`` and the latest ``last_at`` for each key."""
    return activity.groupBy(*key).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def sessions(activity: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize the output of :func:`caller_activity`. A session ends after more than ``gap`` of inactivity.

    The window sorts time slots rather than individual requests, so a bot costs no more than a continuously active user.
    """
    caller_window = Window.partitionBy("caller_id").orderBy("slot")
    idle_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(caller_window)
    )
    is_same_session = idle_micros <= gap // timedelta(microseconds=1)
    slots = (
        aggregate_time_span(activity, "caller_id", "slot")
        .withColumn("opens", F.when(is_same_session, 0).otherwise(1))
        .select(
            "caller_id", "slot", F.sum("opens").over(caller_window).alias("session")
        )
    )
    return (
        activity.join(slots, ["caller_id", "slot"])
        .groupBy("caller_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("requests").alias("requests"),
            F.count_distinct("query_text").alias("distinct_texts"),
        )
        .drop("session")
    )
