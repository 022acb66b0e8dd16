"""Build the version history of each link from a snapshot and subsequent edits.

An edit war can skew a large share of all edits onto one link, so no window spans a link's full edit history.
Edits are ordered within hourly buckets, and context across buckets comes from one summary row per
hour.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from titlebridge.operators.changes import link_edits
from titlebridge.operators.joins import prepare_for_skew_join
from titlebridge.operators.ranking import latest
from titlebridge.scratch import materialize
from titlebridge.sources.schemas import LINK_KEY

_LINK_HOUR_KEY = [*LINK_KEY, "hour"]
_MIN_HOUR_SENTINEL = -(2**62)


def _states_by_hour(links: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the successive states of edited links, dropping consecutive duplicates within each hour."""
    snapshot = links.join(edits.select(*LINK_KEY).distinct(), LINK_KEY, "left_semi")
    deduplicated_edits = latest(
        edits, [*LINK_KEY, "changed_at"], ["last_change_id"]
    ).drop("last_change_id")
    hour = F.coalesce(
        F.floor(F.unix_seconds("changed_at") / 3600), F.lit(_MIN_HOUR_SENTINEL)
    )
    hour_window = Window.partitionBy(*_LINK_HOUR_KEY).orderBy("changed_at")
    return (
        deduplicated_edits.unionByName(snapshot, allowMissingColumns=True)
        .withColumn("hour", hour)
        .withColumn("leads", F.row_number().over(hour_window) == 1)
        .withColumn(
            "repeats",
            F.col("target_title").eqNullSafe(F.lag("target_title").over(hour_window)),
        )
        .filter(F.col("leads") | ~F.col("repeats"))
        .drop("repeats")
    )


def _compute_hourly_context(states: DataFrame) -> DataFrame:
    """Compute per link and hour whether the first state is a change, the prior version count and the next change."""
    is_first = F.col("leads")
    title = F.col("target_title")
    changed_at = F.col("changed_at")
    hourly_summary = states.groupBy(*_LINK_HOUR_KEY).agg(
        F.max(F.when(is_first, title)).alias("leading_title"),
        F.min(changed_at).alias("leading_at"),
        F.min(F.when(~is_first, changed_at)).alias("second_at"),
        F.count(F.when(~is_first, title)).alias("later_versions"),
        F.max(F.struct(changed_at, title))["target_title"].alias("final_title"),
    )
    asc_window = Window.partitionBy(*LINK_KEY).orderBy("hour")
    desc_window = Window.partitionBy(*LINK_KEY).orderBy(F.desc("hour"))
    preceding_frame = Window.unboundedPreceding, -1
    first_is_change = F.col("lead_counts")
    num_versions = F.col("later_versions") + (
        first_is_change & F.col("leading_title").isNotNull()
    ).cast("int")
    first_change_at = F.when(first_is_change, F.col("leading_at")).otherwise(
        F.col("second_at")
    )
    first_is_duplicate = F.col("leading_title").eqNullSafe(
        F.lag("final_title").over(asc_window)
    )
    return hourly_summary.withColumn("lead_counts", ~first_is_duplicate).select(
        *_LINK_HOUR_KEY,
        first_is_change,
        F.coalesce(
            F.sum(num_versions).over(asc_window.rowsBetween(*preceding_frame)), F.lit(0)
        ).alias("versions_before"),
        F.min(first_change_at)
        .over(desc_window.rowsBetween(*preceding_frame))
        .alias("next_change"),
    )


def link_history(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per link and validity interval of a title (SCD Type 2); open interval bounds are null."""
    links = links.select(*LINK_KEY, "target_title")
    edits = link_edits(changes)
    states = materialize(_states_by_hour(links, edits))
    hour_window = Window.partitionBy(*_LINK_HOUR_KEY).orderBy("changed_at")
    edited_versions = (
        states.join(_compute_hourly_context(states), _LINK_HOUR_KEY)
        .filter(F.col("lead_counts") | ~F.col("leads"))
        .select(
            *LINK_KEY,
            (F.col("versions_before") + F.count("target_title").over(hour_window))
            .cast("int")
            .alias("version_no"),
            "target_title",
            F.col("changed_at").alias("valid_from"),
            F.coalesce(F.lead("changed_at").over(hour_window), "next_change").alias(
                "valid_to"
            ),
        )
        .filter(F.col("target_title").isNotNull())
    )
    unedited_links = links.join(
        states.select(*LINK_KEY).distinct(), LINK_KEY, "left_anti"
    )
    return edited_versions.unionByName(
        unedited_links.withColumn("version_no", F.lit(1)), allowMissingColumns=True
    )


def get_edits_as_of(lookups: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest ``edit`` as of each distinct link and ``moment``, or null before the link's first edit.

    An edit is a struct of ``changed_at, last_change_id, target_title, received_at``, whose title is null for a delete.
    """
    lookups = lookups.select(*LINK_KEY, "moment").distinct()
    edit = F.struct(
        "changed_at", "last_change_id", "target_title", "received_at"
    ).alias("edit")
    lookup_keys = prepare_for_skew_join(lookups.select(*LINK_KEY).distinct())
    edits = link_edits(changes, "received_at").join(lookup_keys, LINK_KEY, "left_semi")
    edits = edits.groupBy(*LINK_KEY, F.col("changed_at").alias("moment")).agg(
        F.max(edit).alias("edit")
    )
    events = edits.unionByName(lookups, allowMissingColumns=True)
    events = materialize(
        events.withColumn("hour", F.floor(F.unix_seconds("moment") / 3600))
    )
    prior_hours_window = (
        Window.partitionBy(*LINK_KEY)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_edits = events.groupBy(*_LINK_HOUR_KEY).agg(
        F.max(F.max("edit")).over(prior_hours_window).alias("inherited")
    )
    forward_filled = events.withColumn(
        "latest",
        F.max("edit").over(Window.partitionBy(*_LINK_HOUR_KEY).orderBy("moment")),
    )
    lookup_results = forward_filled.filter(F.col("edit").isNull()).join(
        prior_edits, _LINK_HOUR_KEY
    )
    return lookup_results.select(
        *LINK_KEY, "moment", F.coalesce("latest", "inherited").alias("edit")
    )


def classify_answer_freshness(hits: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare each hit's served ``target_title`` with the ``live_title`` of its link as of ``requested_at``.

    ``freshness`` is ``current`` if they match. Otherwise it is ``unmerged`` if the effective edit, ``change_id``, had
    been received but not yet merged, or ``late`` if that edit arrived after the request.
    """
    hits = materialize(
        hits.withColumnsRenamed(
            {"requested_at": "moment", "target_title": "served_title"}
        )
    )
    edit = F.col("edit")
    served_title = F.col("served_title")
    live_title = F.when(edit.isNull(), served_title).otherwise(edit["target_title"])
    stale_reason = F.when(edit["received_at"] <= F.col("moment"), "unmerged").otherwise(
        "late"
    )
    return hits.join(
        get_edits_as_of(hits, changes), [*LINK_KEY, "moment"], "left"
    ).select(
        "query_id",
        "hit_rank",
        "page_id",
        served_title,
        live_title.alias("live_title"),
        edit["last_change_id"].alias("change_id"),
        F.when(live_title.eqNullSafe(served_title), "current")
        .otherwise(stale_reason)
        .alias("freshness"),
    )
