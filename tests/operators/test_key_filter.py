from sluice.operators.key_filter import split_by_keys
from tests.support import assert_same_rows


def test_split_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "id", "if(id % 7 = 0, NULL, string(id % 50)) AS code"
    )
    keys_df = df.filter("id % 10 = 0")
    candidates_df, unmatched_df = split_by_keys(df, keys_df)
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert (
        unmatched_df.filter("id % 10 = 0").isEmpty() and candidates_df.count() < 2_100
    )


def test_key_matching_respects_collation(spark):
    df, keys_df = (
        spark.sql(f"SELECT '{text}' COLLATE UTF8_LCASE AS code") for text in "aA"
    )
    assert split_by_keys(df, keys_df)[1].isEmpty()
