"""Test that diffing two dashboard builds uses one shuffle and does not widen rows before it."""

from searchtide.marts.dashboard import DASHBOARD_KEYS, DASHBOARD_MEASURES
from searchtide.plans.changes import compare_dashboards
from tests.support import get_query_plan


def test_dashboard_diff_aggregates_only_after_shuffle(spark, capsys):
    def make_dashboard(*rows):
        counts_df = spark.createDataFrame(rows, "origin string, sessions long")
        keys = (
            key if key == "origin" else f"string(NULL) AS {key}"
            for key in DASHBOARD_KEYS
        )
        return counts_df.selectExpr(
            *keys, *(f"sessions AS {name}" for name in DASHBOARD_MEASURES)
        )

    old_df = make_dashboard((None, None), ("", 1), ("home", None), ("tab", 2))
    new_df = make_dashboard((None, 3), ("~", 4), ("home", None), ("tab", 2))
    changes_df = compare_dashboards(old_df, new_df)
    _, pre_shuffle_plan = get_query_plan(changes_df, capsys).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    actual = changes_df.select("change_type", "origin", "search_sessions").collect()
    assert sorted(actual) == [
        ("delete", "", 1),
        ("insert", "~", 4),
        ("update", None, 3),
    ]
