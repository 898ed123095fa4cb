"""Top and bottom contributors per user, with formatted feature values.

The users, attributions and values are made up for the test.
"""


def test_wide_contributors_one_row_per_user(spark):
    from retention.plans.explain import wide_contributors

    rows = [("u1", "top", 1, "a", "2.5", 0.5), ("u1", "bottom", 1, "d", "3", -0.7), ("u2", "top", 1, "b", "x", 0.1)]
    long = spark.createDataFrame(rows, "user_id string, direction string, rank int, feature string, value string, contribution double")
    got = {r["user_id"]: r for r in wide_contributors(long).collect()}
    assert set(got) == {"u1", "u2"}
    assert (got["u1"]["top_1_feature"], got["u1"]["top_1_value"], got["u1"]["bottom_1_contribution"]) == ("a", "2.5", -0.7)
    assert got["u2"]["bottom_1_feature"] is None and got["u2"]["top_3_value"] is None
    assert len(got["u1"]) == 1 + 2 * 3 * 3
