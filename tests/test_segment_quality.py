"""Quality per segment on a few made-up users, with answers worked out by hand."""

from retention.operators.segment_quality import segment_quality

# Made up for the test: plan, actual class, predicted class.
USERS = [("Pro", "a", "a"), ("Pro", "a", "b"), ("Pro", "b", "b"), ("Basic", "a", "a"), (None, "b", "a"), (None, None, "b")]


def test_gap_compares_a_segment_with_all_others(spark):
    rows = segment_quality(spark.createDataFrame(USERS, "plan string, actual string, predicted string"), ["plan"], ("a", "b")).collect()
    got = {(r["value"], r["class"]): tuple(r)[3:] for r in rows}
    # users, support, predicted, correct, precision, recall, gap
    assert got == {
        ("Pro", "a"): (3, 2, 1, 1, 1.0, 0.5, -0.5),
        ("Pro", "b"): (3, 1, 2, 1, 0.5, 1.0, 1.0),
        ("Basic", "a"): (1, 1, 1, 1, 1.0, 1.0, 0.5),
        ("Basic", "b"): (1, 0, 0, 0, 0.0, 0.0, None),
        ("unknown", "a"): (2, 0, 1, 0, 0.0, 0.0, None),
        ("unknown", "b"): (2, 1, 1, 0, 0.0, 0.0, -1.0),
    }
