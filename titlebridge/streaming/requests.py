"""Streaming jobs over lookup requests and picks: answers, hourly counts, outcomes and sessions.

Each job deduplicates requests using Spark's state store. By default there is no watermark, so state is unbounded and
no row is dropped as late. If lateness has a known bound, pass it as ``max_delay`` (e.g. ``"7 days"``) to evict state.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from titlebridge.languages import MAIN_LANGS, LANG_PAIR_COLUMNS, Langs
from titlebridge.operators import lookup, usage
from titlebridge.operators.joins import prepare_for_skew_join
from titlebridge.operators.usage import SESSION_GAP
from titlebridge.plans.derived import replace_rows
from titlebridge.plans.indexes import open_title_index
from titlebridge.scratch import materialize
from titlebridge.sources.store import Store
from titlebridge.sources.tables import (
    ANSWERS,
    CALLER_ACTIVITY,
    HOURLY_REQUESTS,
    REQUEST_PICKS,
    SESSIONS,
)
from titlebridge.streaming.sink import into_store

WATERMARK_DELAY = timedelta(hours=1)
PICK_WINDOW = timedelta(minutes=30)


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, with no shuffle and no state.

    Streaming ``dropDuplicates`` does no partial aggregation before the shuffle, so without this step a burst of
    redeliveries of one request would all go to a single task.
    """
    return stream.mapInArrow(_deduplicate_arrow_batches, stream.schema)


def _deduplicate_with_watermark(
    stream: DataFrame, time_col: str, keys: list[str], max_delay: str | None
) -> DataFrame:
    stream = deduplicate_within_batches(stream)
    watermarked = stream.withWatermark(time_col, max_delay) if max_delay else stream
    return watermarked.dropDuplicates([*keys, time_col])


def _deduplicate_request_stream(
    requests: DataFrame, max_delay: str | None, *columns: str
) -> DataFrame:
    return _deduplicate_with_watermark(
        requests.select("query_id", "requested_at", *columns),
        "requested_at",
        ["query_id"],
        max_delay,
    )


def translate_requests(
    store: Store,
    links: DataFrame,
    requests: DataFrame,
    main_langs: Langs = MAIN_LANGS,
    max_delay: str | None = None,
) -> DataStreamWriter:
    """Search the store's title index for each new request, and append its status and best translation."""
    lang_pairs = materialize(links.select(*LANG_PAIR_COLUMNS).distinct())

    def get_top_translated_hit(title_col: str) -> Column:
        return F.min_by(
            title_col, F.when(F.col("target_title").isNotNull(), F.col("hit_rank"))
        ).alias(title_col)

    def write_answers(batch: DataFrame) -> None:
        results = lookup.translate_titles(
            batch, open_title_index(store), links, main_langs, pairs=lang_pairs
        )
        answers = results.groupBy("query_id", "status").agg(
            F.count("page_id").alias("hits"),
            F.count("target_title").alias("translated_hits"),
            get_top_translated_hit("source_title"),
            get_top_translated_hit("target_title"),
        )
        store.add(ANSWERS, answers)

    return into_store(
        _deduplicate_request_stream(
            requests, max_delay, "query_text", *LANG_PAIR_COLUMNS
        ),
        store,
        "answers",
        write_answers,
    )


def count_requests_hourly(
    store: Store, requests: DataFrame, max_delay: str | None = None
) -> DataStreamWriter:
    """Maintain request counts per UTC hour and source language."""
    counts = (
        _deduplicate_request_stream(
            requests, max_delay, "source_lang", "use_combined", "received_at"
        )
        .groupBy(
            F.window("requested_at", "1 hour"),
            F.coalesce("source_lang", F.lit("")).alias("source_lang"),
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if("use_combined").alias("combined_requests"),
            F.count_if(
                F.col("received_at") > F.col("requested_at") + WATERMARK_DELAY
            ).alias("late_requests"),
        )
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )
    return into_store(
        counts,
        store,
        "hourly_requests",
        partial(store.add, HOURLY_REQUESTS),
        "update",
        reads_once=True,
    )


def join_picks(
    store: Store,
    requests: DataFrame,
    picks: DataFrame,
    max_delay: str | None = None,
    num_salts: int = 4,
) -> DataStreamWriter:
    """Maintain the count of picks (opened pages) and the first pick within 30 minutes of each request.

    Requests and picks are matched in a stream-stream join. Each micro-batch appends its increments, and every
    request also emits a count of 0, so it appears in the output before its 30-minute window closes.

    Adaptive query execution does not handle skew in streaming joins, so picks are salted with ``num_salts`` values
    and each request is replicated for every salt. ``num_salts`` must not change once the stream has started.
    """
    pick_cols = ["picked_at", "lang", "page_id"]
    salted_picks = _deduplicate_with_watermark(
        picks.select("query_id", *pick_cols).dropna(),
        "picked_at",
        ["query_id", "lang", "page_id"],
        max_delay,
    )
    salted_picks = salted_picks.withColumn(
        "shard", F.pmod(F.hash(*pick_cols), F.lit(num_salts))
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    salted_requests = _deduplicate_request_stream(requests, max_delay).withColumn(
        "shard", all_salts
    )
    in_window = salted_picks.picked_at.between(
        salted_requests.requested_at, salted_requests.requested_at + PICK_WINDOW
    )
    matches = salted_requests.join(
        salted_picks,
        (salted_requests.query_id == salted_picks.query_id)
        & (salted_requests.shard == salted_picks.shard)
        & in_window,
    )
    matched_picks = matches.select(
        salted_requests.query_id,
        F.lit(1).alias("picks"),
        F.struct(*pick_cols).alias("first_pick"),
    )
    increments = matched_picks.unionByName(
        requests.select("query_id", F.lit(0).alias("picks")), allowMissingColumns=True
    )
    return into_store(
        increments,
        store,
        "request_picks",
        partial(store.add, REQUEST_PICKS),
        reads_once=True,
    )


def track_sessions(
    store: Store,
    requests: DataFrame,
    gap: timedelta = SESSION_GAP,
    max_delay: str | None = None,
) -> DataStreamWriter:
    """Sessionize requests per caller, recomputing only sessions within ``gap`` of the new requests' time span."""

    def filter_overlapping(
        df: DataFrame, spans: DataFrame, margin: timedelta
    ) -> DataFrame:
        overlaps = (F.col("last_at") >= F.col("since") - margin) & (
            F.col("first_at") <= F.col("until") + margin
        )
        periods = spans.toDF("caller_id", "since", "until")
        return (
            df.join(prepare_for_skew_join(periods), "caller_id")
            .filter(overlaps)
            .select(*df.columns)
        )

    def recompute_sessions(batch: DataFrame) -> None:
        batch_spans = usage.aggregate_time_span(
            store.add(CALLER_ACTIVITY, usage.caller_activity(batch, gap)), "caller_id"
        )
        stale_sessions = materialize(
            filter_overlapping(
                store.lookup(SESSIONS, batch_spans.select("caller_id")),
                batch_spans,
                gap,
            )
        )
        affected_spans = usage.aggregate_time_span(
            batch_spans.unionByName(stale_sessions.select(*batch_spans.columns)),
            "caller_id",
        )
        # Activity is stored in arrival order, so this lower bound lets the scan skip most historical data.
        recent_activity = store.read(CALLER_ACTIVITY).filter(
            F.col("last_at") >= affected_spans.agg(F.min("first_at")).scalar()
        )
        replace_rows(
            store,
            SESSIONS,
            stale_sessions,
            usage.sessions(
                filter_overlapping(recent_activity, affected_spans, timedelta(0)), gap
            ),
        )

    caller_requests = _deduplicate_request_stream(
        requests.filter(F.col("caller_id").isNotNull()),
        max_delay,
        "caller_id",
        "query_text",
    )
    return into_store(
        caller_requests, store, "sessions", recompute_sessions, reads_once=True
    )
