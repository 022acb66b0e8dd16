"""Test the auxiliary search indexes against brute force, after the initial build and after page edits."""

from collections import Counter
from dataclasses import replace
from fnmatch import fnmatchcase
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.plain_search import ReferenceIndex, edit_distance, title_terms
from tests.support import at, create_df, rows
from titlebridge.operators import permuterm
from titlebridge.operators.champions import score_postings
from titlebridge.operators.compound_search import search_ranked
from titlebridge.operators.deletions import MAX_INDEXED_TERM_LENGTH, find_similar_terms
from titlebridge.operators.proximity import search_proximity
from titlebridge.operators.spelling import suggest_spellings
from titlebridge.plans.alerts import merge_changes_and_alert
from titlebridge.plans.indexes import build_title_index, open_title_index
from titlebridge.queries.workspace import create_scratch_store
from titlebridge.sources import schemas
from titlebridge.sources.tables import PAGES, SEARCH_AIDS

# Synthetic wiki data.
RANDOM = Random(0)
LONG_WORD = "dlouhatanskeslovo" * 2
WORDS = ["".join(RANDOM.choices("kopř𐐨", k=RANDOM.randint(2, 10))) for _ in range(120)]
WORDS += [LONG_WORD[: MAX_INDEXED_TERM_LENGTH + offset] for offset in (-1, 0, 1, 9)]


def generate_text(max_words):
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
    return " ".join(RANDOM.choices(WORDS, weights, k=RANDOM.randint(1, max_words)))


def add_typo(word, replacements):
    for _ in range(RANDOM.randint(1, 3)):
        pos = RANDOM.randint(0, len(word))
        word = (
            word[:pos]
            + RANDOM.choice(replacements)
            + word[pos + RANDOM.randint(0, 2) :]
        )
    return word


# The ranking of the "echo" titles depends on the mean title length, which the edits raise without changing them.
REPEATED_TERM_TITLES = ["echo", "echo echo ka ke ki"] * 10
INITIAL_TITLES = dict(
    enumerate(
        [
            *WORDS,
            *(generate_text(6) for _ in range(200)),
            *REPEATED_TERM_TITLES,
            "zanikle",
        ]
    )
)
EDITS = {
    page_id: RANDOM.choice([None, generate_text(4)])
    for page_id in RANDOM.sample(range(300), 90)
}
EDITS |= {max(INITIAL_TITLES): None, 499: f"{'x' * 300}inka", 500: "novinka"}
EDITS |= {501: " ".join(f"vata{i % 50}" for i in range(6000))}
TITLES_BY_STAGE = {
    "built": INITIAL_TITLES,
    "refreshed": {
        page_id: title for page_id, title in (INITIAL_TITLES | EDITS).items() if title
    },
}

TYPOS = sorted(
    {
        *(add_typo(word, ["", "k", "x"]) for word in WORDS + WORDS[-4:] * 5),
        "zanikly",
        "novinky",
    }
    - {""}
)
PATTERNS = sorted(
    {
        *(add_typo(word, "**?") for word in WORDS),
        "*",
        "",
        "?*",
        "e*",
        "*ikl*",
        "*inka",
        "echo",
        "* e*",
    }
)
RANGES = [sorted(RANDOM.sample(WORDS, 2)) for _ in range(20)] + [["e", "f"]]
SEARCHES = [{"kind": "wildcard", "search_text": pattern} for pattern in PATTERNS]
SEARCHES += [
    {"kind": "term_range", "term_from": low, "term_to": high} for low, high in RANGES
]
TEXTS = [
    *(generate_text(3) for _ in range(60)),
    *TYPOS[::4],
    "zanikle",
    "zanikly",
    "novinka",
    "echo",
    None,
]


def create_czech_df(spark, lang_col, text_col, texts):
    return create_df(
        spark, f"{lang_col} STRING, {text_col} STRING", [("cs", text) for text in texts]
    )


def typed_searches(spark):
    search_rows = [
        search | {"search_id": search_id, "lang": "cs"}
        for search_id, search in enumerate(SEARCHES)
    ]
    return create_df(spark, schemas.TYPED_SEARCHES_SCHEMA, search_rows)


def build_reference_index(stage):
    return ReferenceIndex(
        {
            page_id: title_terms(title)
            for page_id, title in TITLES_BY_STAGE[stage].items()
        }
    )


def plain(text):
    return text.replace("ř", "r")


def reference_top_pages(reference, search, k=10):
    def matches_search(term):
        if search["kind"] == "wildcard":
            return fnmatchcase(term, plain(search["search_text"]))
        return plain(search["term_from"]) <= term <= plain(search["term_to"])

    return reference.best(filter(matches_search, reference.df), combine=max, k=k)


def suggestion(reference, text):
    term_counts = Counter(
        term for terms in reference.documents.values() for term in terms
    )
    nearest = [
        min(
            (edit_distance(token, term), -term_counts[term], term)
            for term in term_counts
        )
        for token in title_terms(text)
    ]
    corrected_terms = (
        term if distance <= 2 else token
        for token, (distance, _, term) in zip(title_terms(text), nearest)
    )
    return " ".join(corrected_terms) or None


@pytest.fixture(scope="module")
def watched(spark, tmp_path_factory):
    """Return a store, its index before and after merging the edits, and the alerts raised by the merge."""
    pages = create_df(
        spark,
        schemas.PAGES_SCHEMA,
        [
            ("cs", page_id, 0, title, False, 1)
            for page_id, title in INITIAL_TITLES.items()
        ],
    )
    store = create_scratch_store(
        spark, {PAGES: pages.union(pages.limit(9).withColumn("lang", F.lit("fi")))}
    )
    initial_index = build_title_index(
        store, store.read(PAGES), aids=SEARCH_AIDS.values()
    )
    edits = [
        (page_id, "cs", page_id, "set" if title else "delete", 0, title, at(), at())
        for page_id, title in EDITS.items()
    ]
    requests = create_df(
        spark,
        schemas.REQUESTS_SCHEMA,
        [(query_id, text, "cs") for query_id, text in enumerate(TEXTS)] * 2,
    )
    changes = create_df(spark, schemas.PAGE_CHANGES_SCHEMA, edits * 2)
    alerts_path = str(tmp_path_factory.mktemp("watch") / "alerts")
    alerts = merge_changes_and_alert(
        store, typed_searches(spark), requests, changes, alerts_path
    )
    return {
        "store": store,
        "built": initial_index,
        "refreshed": open_title_index(store),
        "alerts": alerts,
    }


@pytest.fixture(params=TITLES_BY_STAGE)
def stage(request, watched):
    return watched[request.param], build_reference_index(request.param)


def test_deletion_table_finds_all_terms_within_edit_distance_two(spark, stage):
    index, reference = stage
    texts = sorted(set(map(plain, TYPOS)))
    result_df = find_similar_terms(
        create_czech_df(spark, "source_lang", "text", texts), index.deletions
    )
    distances = (
        (text, term, edit_distance(text, term))
        for text in texts
        for term in sorted(reference.df)
    )
    assert rows(result_df, "text", "word", "distance") == [
        row for row in distances if row[2] <= 2
    ]


def test_single_typo_is_corrected_from_current_vocabulary(spark, stage):
    index, reference = stage
    result_df = suggest_spellings(
        create_df(spark, schemas.REQUESTS_SCHEMA, [(0, "zanikly novinky", "cs")]), index
    )
    assert rows(result_df, "suggestion", "corrected_terms") == [
        (suggestion(reference, "zanikly novinky"), 1)
    ]


@pytest.mark.parametrize(
    "patterns", [PATTERNS, ["*ikl*", "no*ka", "*cho"]], ids=["many", "few"]
)
def test_rotation_table_finds_all_wildcard_matches(spark, stage, patterns):
    index, reference = stage
    patterns = sorted(set(map(plain, patterns)))
    patterns_df = create_czech_df(spark, "lang", "pattern", patterns)
    expected = [
        (pattern, term)
        for pattern in patterns
        for term in sorted(reference.df)
        if fnmatchcase(term, pattern)
    ]
    assert (
        rows(
            permuterm.match_wildcard_terms(patterns_df, index.rotations),
            "pattern",
            "term",
        )
        == expected
    )


def assert_ranking_matches(spark, index, reference, k):
    actual = rows(
        search_ranked(typed_searches(spark), index, k),
        "search_id",
        "hit_rank",
        "page_id",
        "score",
    )
    expected_hits = [
        (search_id, *hit)
        for search_id, search in enumerate(SEARCHES)
        for hit in reference_top_pages(reference, search, k)
    ]
    assert actual == [(*hit[:-1], pytest.approx(hit[-1])) for hit in expected_hits]


def test_broad_searches_use_ten_champions_per_term_without_postings(spark, stage):
    index, reference = stage
    assert_ranking_matches(spark, replace(index, postings=None), reference, k=10)
    counts_df = (
        score_postings(index.vocabulary.filter("lang = 'cs'"), index, k=10)
        .groupBy("term")
        .count()
    )
    assert dict(rows(counts_df)) == {
        term: min(doc_freq, 10) for term, doc_freq in reference.df.items()
    }


def test_falls_back_to_postings_when_k_exceeds_champion_list_size(spark, watched):
    assert_ranking_matches(
        spark, watched["built"], build_reference_index("built"), k=15
    )


def test_proximity_gaps_match_brute_force(spark, stage):
    index, reference = stage
    texts = sorted(
        {
            *TEXTS[:60],
            "echo ke",
            "echo echo",
            "ki echo",
            "the",
            "vata0 vata4",
            "vata0 vata5",
        }
    )
    result_df = search_proximity(
        create_czech_df(spark, "lang", "search_text", texts), index, max_gap=3
    )
    expected = []
    for text, phrase in zip(texts, map(title_terms, texts)):
        for page_id, terms in sorted(reference.documents.items()) if phrase else ():
            candidates = combinations(
                [pos for pos, term in enumerate(terms) if term in phrase], len(phrase)
            )
            matches = [
                positions
                for positions in candidates
                if [terms[pos] for pos in positions] == phrase
            ]
            gaps = [
                max(
                    (
                        next_pos - prev_pos - 1
                        for prev_pos, next_pos in pairwise(positions)
                    ),
                    default=0,
                )
                for positions in matches
            ]
            if (min_gap := min(gaps, default=9)) <= 3:
                starts = {
                    positions[0]
                    for positions, gap in zip(matches, gaps)
                    if gap == min_gap
                }
                expected.append((text, page_id, min_gap, min(starts), len(starts)))
    assert (
        rows(result_df, "search_text", "page_id", "gap", "first_pos", "occurrences")
        == expected
    )
    assert {row[2] for row in expected} == {0, 1, 2, 3}


def test_incrementally_updated_search_aids_match_full_rebuild(watched):
    rebuilt_index = build_title_index(watched["store"], watched["store"].read(PAGES))
    for name in SEARCH_AIDS:
        updated_df = getattr(watched["refreshed"], name)
        rebuilt_df = getattr(rebuilt_index, name)
        assert set(updated_df.inputFiles()) > set(
            getattr(watched["built"], name).inputFiles()
        )
        assert (
            updated_df.exceptAll(rebuilt_df)
            .union(rebuilt_df.exceptAll(updated_df))
            .isEmpty()
        )
    before, after = (
        watched[stage].champions.filter("term = 'echo'").first()
        for stage in TITLES_BY_STAGE
    )
    assert before != after


def test_alerts_list_exactly_the_searches_with_changed_results(watched):
    def iter_results(reference):
        for query_id, text in enumerate(TEXTS):
            page_ids = [
                page_id
                for _, page_id, _ in reference.best(title_terms(text), all_terms=True)
            ]
            yield "request", query_id, page_ids, (
                None if page_ids else suggestion(reference, text)
            )
        for search_id, search in enumerate(SEARCHES):
            yield "typed", search_id, [
                page_id for _, page_id, _ in reference_top_pages(reference, search)
            ], None

    result_pairs = zip(
        *(iter_results(build_reference_index(stage)) for stage in TITLES_BY_STAGE)
    )
    expected = [
        (*before[:3], after[2], before[3], after[3])
        for before, after in result_pairs
        if before != after
    ]
    assert (
        rows(watched["alerts"]) == expected
        and 20 < len(expected) < len(TEXTS) + len(SEARCHES) - 20
    )
