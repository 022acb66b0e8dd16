"""Alerts for saved searches whose results change after page edits."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.keys import digest
from titlebridge.languages import MAIN_LANGS, Langs
from titlebridge.operators import search
from titlebridge.operators.compound_search import search_ranked
from titlebridge.operators.indexing import Index
from titlebridge.operators.joins import prepare_for_skew_join
from titlebridge.operators.spelling import QUERY_TEXT_KEY, suggest_spellings
from titlebridge.plans.indexes import open_title_index
from titlebridge.plans.maintenance import merge_page_changes
from titlebridge.scratch import materialize
from titlebridge.session import reading_all_languages
from titlebridge.sources.outputs import publish
from titlebridge.sources.store import Store

TYPED, REQUEST = "typed", "request"


def _collect_hit_lists(hits: DataFrame, key_col: str) -> DataFrame:
    page_ids = F.sort_array(F.collect_list(F.struct("hit_rank", "page_id")))["page_id"]
    return hits.groupBy(F.col(key_col).alias("question")).agg(page_ids.alias("pages"))


def _evaluate_saved_searches(
    typed_queries: DataFrame, text_queries: DataFrame, index: Index
) -> DataFrame:
    """Return ``question, pages, suggestion`` for each distinct query that has hits or a spelling suggestion."""
    hits = search_ranked(
        typed_queries.withColumnRenamed("question", "search_id"), index
    )
    typed_results = materialize(_collect_hit_lists(hits, "search_id"))
    text_results = materialize(
        _collect_hit_lists(search.search_titles(text_queries, index), "question")
    )
    unmatched = materialize(text_queries.join(text_results, "question", "left_anti"))
    suggestions = unmatched.join(
        suggest_spellings(unmatched, index), QUERY_TEXT_KEY
    ).select("question", "suggestion")
    return text_results.unionByName(typed_results).unionByName(
        materialize(suggestions), allowMissingColumns=True
    )


def _diff_search_results(before: DataFrame, after: DataFrame) -> DataFrame:
    snapshots = {"before": before, "after": after}
    before, after = (
        df.toDF("question", f"pages_{name}", f"suggestion_{name}")
        for name, df in snapshots.items()
    )
    page_lists = {
        f"pages_{name}": F.coalesce(f"pages_{name}", F.array()) for name in snapshots
    }
    joined = before.join(after, "question", "full").withColumns(page_lists)
    is_unchanged = (F.col("pages_before") == F.col("pages_after")) & F.equal_null(
        "suggestion_before", "suggestion_after"
    )
    return joined.filter(~is_unchanged).select(
        "question", *page_lists, "suggestion_before", "suggestion_after"
    )


def merge_changes_and_alert(
    store: Store,
    searches: DataFrame,
    requests: DataFrame,
    page_changes: DataFrame,
    folder: str,
    main_langs: Langs = MAIN_LANGS,
) -> DataFrame:
    """Merge a page change feed into the store and write an alert for each saved search whose results change.

    An alert contains the ``origin`` (typed search or request), the ``search_id``, the top ten page ids before and
    after, and spelling suggestions for requests without hits. Identical searches are evaluated and compared once.
    Changes are committed only after the alerts are written to the new ``folder``, so a failed run loses no alerts.
    """
    typed_queries = searches.filter(F.col("lang").isin(*main_langs))
    text_queries = requests.filter(search.is_main_language(main_langs))
    text_queries = search.deduplicate_requests(
        text_queries, *QUERY_TEXT_KEY
    ).withColumnRenamed("query_id", "search_id")
    typed_queries, text_queries = (
        df.withColumn("question", digest(*df.drop("search_id").columns))
        for df in (typed_queries, text_queries)
    )
    distinct_queries = [
        materialize(df.drop("search_id").distinct())
        for df in (typed_queries, text_queries)
    ]
    saved_searches = typed_queries.select(
        F.lit(TYPED).alias("origin"), "search_id", "question"
    ).union(text_queries.select(F.lit(REQUEST), "search_id", "question"))
    with store.transaction(), reading_all_languages(store.spark):
        before = _evaluate_saved_searches(*distinct_queries, open_title_index(store))
        merge_page_changes(store, page_changes, main_langs)
        index = open_title_index(store)
        # Materialize the vocabulary: nearly every step reads it and would otherwise merge its updates again.
        changed = _diff_search_results(
            before,
            _evaluate_saved_searches(
                *distinct_queries,
                replace(index, vocabulary=materialize(index.vocabulary)),
            ),
        )
        return publish(
            saved_searches.join(prepare_for_skew_join(changed), "question").drop(
                "question"
            ),
            folder,
        )
