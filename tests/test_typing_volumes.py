"""Test the shuffle volume of prefix and wildcard searches on synthetic titles."""

from tests.support import create_df, rows, get_shuffle_row_counts
from titlebridge.operators import indexing, permuterm
from titlebridge.operators.compound_search import search_while_typing
from titlebridge.scratch import materialize
from titlebridge.session import configure_session
from titlebridge.sources import schemas


def test_common_prefix_matches_are_shuffled_once(spark, shuffled):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    pages = [
        ("cs", page_id, 0, "Common_word" if page_id else "Common_rare")
        for page_id in range(2000)
    ]
    index = indexing.index_titles(
        materialize(
            indexing.build_title_documents(
                create_df(session, schemas.PAGES_SCHEMA, pages)
            )
        )
    )
    requests = create_df(
        session,
        schemas.REQUESTS_SCHEMA,
        [(0, "co", "cs"), (1, "CO", "cs"), (2, "rare co", "cs")],
    )
    hits = search_while_typing(requests, index, k=2)
    assert rows(hits, "query_id", "hit_rank", "page_id") == [
        (0, 1, 0),
        (0, 2, 1),
        (1, 1, 0),
        (1, 2, 1),
        (2, 1, 0),
    ]
    assert [
        row_count
        for row_count in shuffled + get_shuffle_row_counts(hits)
        if row_count > 1000
    ] == [2000]


def test_wildcard_match_shuffles_only_terms_of_most_selective_key(spark, shuffled):
    terms = [("cs", f"abcdefgh{i}") for i in range(1000)] + [("cs", "abcdefghz")]
    rotations = permuterm.build_rotation_table(
        create_df(spark, "lang STRING, term STRING", terms)
    )
    matches = permuterm.match_wildcard_terms(
        create_df(spark, "lang STRING, pattern STRING", [("cs", "abcdefghz*")]),
        rotations,
    )
    assert rows(matches, "term") == [("abcdefghz",)]
    assert 0 < max(shuffled + get_shuffle_row_counts(matches)) < 500
