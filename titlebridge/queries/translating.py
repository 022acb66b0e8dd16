"""Queries that serve the logged translation requests and evaluate the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.languages import MAIN_LANGS, LANG_PAIR_COLUMNS
from titlebridge.operators import (
    history,
    lookup,
    search,
    spelling,
    unicode_forms,
    usage,
)
from titlebridge.plans.indexes import build_plain_title_index, build_title_index
from titlebridge.plans.lookup import (
    Translator,
    recover_misses,
    sort_requests,
    translate_foreign,
)
from titlebridge.queries import workspace
from titlebridge.queries.searching import get_main_language_requests
from titlebridge.scratch import run_concurrently, materialize, new_scratch_path
from titlebridge.sources.inputs import InputTables
from titlebridge.sources.tables import DELETIONS, LINKS, PAGES, ROTATIONS, SEARCH_AIDS


def _get_distinct_requests(inputs: InputTables) -> DataFrame:
    return search.deduplicate_requests(
        inputs.requests(), "query_text", *LANG_PAIR_COLUMNS
    )


def validate_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each request's language codes and write out the accepted and rejected requests.

    No index is needed, so unsupported language pairs can be rejected early. Returns each request's backend, status
    and delivery count.
    """
    inputs = InputTables(spark, sf_dir)
    validated = sort_requests(
        inputs.requests(), inputs.links(), new_scratch_path(spark, "requests")
    )
    return validated.select("query_id", "backend", "status", "deliveries")


def translate_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate each request using the title index, returning up to ten matching pages with their target titles.

    Every request appears in the output. A failed request has a single row of rank 0, with the reason in ``status``
    and an optional spelling ``suggestion``.
    """
    inputs = InputTables(spark, sf_dir)
    index = workspace.create_stored_title_index(inputs)
    results = lookup.translate_titles(
        _get_distinct_requests(inputs), index, inputs.links(), suggest=True
    )
    return results.select(
        "query_id",
        "hit_rank",
        "status",
        "page_id",
        "source_title",
        "target_title",
        "suggestion",
    )


def translate_two_way(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate each request using the combined index, which only requires one side to be a main language.

    Links in the requested direction are preferred. If none match, the lookup falls back to links of the reverse
    pair, as indicated by ``direction``.
    """
    inputs = InputTables(spark, sf_dir)
    results = lookup.translate_two_way(
        _get_distinct_requests(inputs), workspace.create_stored_combined_index(inputs)
    )
    return results.select(
        "query_id",
        "hit_rank",
        "status",
        "direction",
        "page_id",
        "source_title",
        "target_title",
    )


def answer_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve a batch of requests according to their flags and return the published translations.

    Namespace prefixes and duplicates are removed unless a request opts out. Untranslated titles and failed requests
    are written alongside the translations.
    """
    inputs = InputTables(spark, sf_dir)
    indexes = run_concurrently(
        spark,
        lambda: workspace.create_stored_title_index(inputs),
        lambda: workspace.create_stored_combined_index(inputs),
    )
    answers = Translator(*indexes, inputs.links()).answer(inputs.requests())
    return answers.publish(new_scratch_path(spark, "answers")).translations


def untranslated_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return titles that match a request but have no link to the target language.

    These show that the page exists and only its translation is missing. They are listed when the request asks for
    them or has no translations.
    """
    inputs = InputTables(spark, sf_dir)
    requests = get_main_language_requests(
        inputs, "use_combined", "show_not_found"
    ).filter(~lookup.flag("use_combined"))
    return lookup.untranslated_titles(
        lookup.translate_titles(requests, workspace.title_index(inputs), inputs.links())
    )


def did_you_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a spelling correction for each request with no hits, using terms from the title vocabulary.

    ``corrected_terms`` is 0 if no term could be corrected, e.g. when all terms are known but never co-occur.
    Candidates come from the spelling table stored with the index.
    """
    inputs = InputTables(spark, sf_dir)
    index = workspace.create_stored_title_index(inputs, DELETIONS)
    unmatched = materialize(
        search.find_unmatched_requests(get_main_language_requests(inputs), index)
    )
    suggestions = spelling.suggest_spellings(unmatched, index)
    return unmatched.join(suggestions, spelling.QUERY_TEXT_KEY).select(
        "query_id", "suggestion", "corrected_terms"
    )


def translate_exact_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate requests by case-insensitive exact match on the full title.

    This needs no index and returns no fuzzy matches, which suits machine-generated lists of titles.
    """
    inputs = InputTables(spark, sf_dir)
    return lookup.translate_exact_titles(
        inputs.requests(), inputs.pages(), inputs.links()
    )


def translate_collated_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate requests that match a full title, ignoring case, accents, spacing and Unicode normalization form.

    Rows not marked ``exact`` are the matches that ``translate_exact_titles`` misses.
    """
    inputs = InputTables(spark, sf_dir)
    return unicode_forms.translate_collated_titles(inputs.requests(), *inputs.wiki())


def recover_unicode_misses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retry requests with no hits after normalizing both the query text and the titles.

    This recovers misses caused by decomposed accents, ligatures, invisible characters or letters such as
    ``þ``. A request that still has no hits gets a single row of rank 0.
    """
    inputs = InputTables(spark, sf_dir)
    store = workspace.create_scratch_store(spark)
    with store.transaction():
        run_concurrently(
            spark,
            lambda: store.replace(LINKS, inputs.links()),
            lambda: build_title_index(store, inputs.pages(spread=True)),
            lambda: build_plain_title_index(store, inputs.pages(spread=True)),
        )
    return recover_misses(store, inputs.requests())


def translate_any_script(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate from a language with no indexed wiki by partial match on link titles.

    Chinese and Japanese titles are matched by single characters, and words with vowel signs are not split. The pages
    that link to a hit vote on its translation.
    """
    inputs = InputTables(spark, sf_dir)
    store = workspace.create_scratch_store(
        spark, {PAGES: inputs.pages(), LINKS: inputs.links()}
    )
    return translate_foreign(store, inputs.requests())


def translate_typed_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate the results of phrase, wildcard, range and weighted searches into the other main languages.

    Returns one row per search, page and language. ``target_title`` is null if the page has no link to that language.
    """
    inputs = InputTables(spark, sf_dir)
    index = workspace.create_stored_title_index(inputs, ROTATIONS)
    return lookup.translate_typed_searches(
        inputs.typed_searches(), index, inputs.links(), MAIN_LANGS
    )


def answer_typed_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve phrase, wildcard, range and weighted searches from a store, translating into the other main languages.

    Returns the distinct translations of the top ten pages without namespace prefixes, falling back to the
    untranslated pages. A search with no hits gets a status with the reason, plus a spelling suggestion if its input
    was words.
    """
    inputs = InputTables(spark, sf_dir)
    store = workspace.create_scratch_store(spark, {LINKS: inputs.links()})
    build_title_index(store, inputs.pages(spread=True), aids=SEARCH_AIDS.values())
    return Translator.open(store).answer_searches(inputs.typed_searches(), MAIN_LANGS)


def stale_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each hit served from the stored links with the link's actual state as of the request time.

    Stale answers are ``unmerged`` if merging the feed more often would have avoided them, and ``late`` otherwise.
    """
    inputs = InputTables(spark, sf_dir)
    requests = get_main_language_requests(inputs, "requested_at")
    results = lookup.translate_titles(
        requests, workspace.title_index(inputs), inputs.links()
    )
    return history.classify_answer_freshness(
        results.filter(F.col("status") == lookup.OK), inputs.link_changes()
    )


def translate_via_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate requests between two languages that have no indexed wiki.

    A stored page that links to both languages acts as a pivot, and ``pivots`` counts the pages that support each
    translation.
    """
    inputs = InputTables(spark, sf_dir)
    return lookup.translate_via_pivot(inputs.requests(), inputs.links())


def search_backend_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each main-language request against both indexes and count the results they have in common.

    This shows what callers would gain or lose by migrating from one index to the other.
    """
    inputs = InputTables(spark, sf_dir)
    requests = get_main_language_requests(inputs)
    results = run_concurrently(
        spark,
        lambda: lookup.translate_titles(
            requests, workspace.title_index(inputs), inputs.links()
        ),
        lambda: lookup.translate_two_way(requests, workspace.combined_index(inputs)),
    )
    return usage.compute_backend_agreement(*results)


def search_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate title search ranking per wiki, using clicked pages as the ground truth.

    Returns the number of requests whose clicked page ranked first or in the top ten, and the mean reciprocal rank.
    """
    inputs = InputTables(spark, sf_dir)
    requests = get_main_language_requests(inputs)
    return usage.compute_search_quality(
        requests,
        search.search_titles(requests, workspace.title_index(inputs)),
        inputs.picks(),
    )


def unmet_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pages that were a request's top hit but had no translation, with affected request and caller counts.

    Editors can use this to prioritise the most requested missing links.
    """
    inputs = InputTables(spark, sf_dir)
    requests = get_main_language_requests(inputs, "caller_id", "requested_at")
    return usage.compute_unmet_demand(
        lookup.translate_titles(
            requests, workspace.title_index(inputs), inputs.links(), k=1
        )
    )
