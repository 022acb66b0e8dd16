"""Data volume tests for dictionaries and range joins over a synthetic vocabulary."""

from tests.support import at, create_df, rows, get_shuffle_row_counts
from titlebridge.operators.range_join import range_join
from titlebridge.operators.spelling import suggest_spellings
from titlebridge.plans.indexes import build_title_index, open_title_index
from titlebridge.queries.workspace import create_scratch_store
from titlebridge.sources.tables import PAGES

TERMS = [f"word{number:04d}" for number in range(300)]


def test_narrow_range_join_shuffles_fewer_rows_than_vocabulary_size(spark, shuffled):
    terms_df = create_df(
        spark, "lang STRING, term STRING", [("cs", term) for term in TERMS]
    )
    ranges_df = create_df(
        spark, "lang STRING, low STRING, high STRING", [("cs", "word0011", "word0014")]
    )
    joined_df = range_join(ranges_df, terms_df, ["lang"], "term")
    assert rows(joined_df, "term") == [(term,) for term in TERMS[11:15]]
    assert 0 < sum(shuffled + get_shuffle_row_counts(joined_df)) < len(TERMS)
