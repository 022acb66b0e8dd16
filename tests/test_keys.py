from tests.support import create_df, rows
from titlebridge.functions.keys import digest


def test_digests_are_16_bytes_and_distinct_per_value_combination(spark):
    df = create_df(
        spark,
        "a STRING, b STRING",
        [("x", "yz"), ("xy", "z"), ("x", None), (None, "x"), ("x", "")],
    )
    digests = {bytes(key) for key, in rows(df.select(digest("a", "b")))}
    assert [len(key) for key in digests] == [16] * 5
