"""Test passing and failing cases for each type of data quality rule."""

from skyledger.quality import rules
from skyledger.schemas import CHECK_RULES, STATION_KEY
from tests.support import NAN, assert_rows, table

ROWS = [
    (1, "Verano", 1.0),
    (2, "Verano", NAN),
    (2, "verano", NAN),
    (2, None, None),
    (2, None, 2.0),
]


def seasons_table(spark):
    return table(spark, "station_id long, season string, value double", ROWS)


def test_each_rule_reports_status_and_failure_count(spark):
    cases = [
        (("t", "station_id", "not_null", None, None), ("pass", 0)),
        (("t", "value", "not_null", None, None), ("fail", 3)),
        (("t", "season", "unique", False, None), ("fail", 1)),
        (("t", "season", "unique", True, None), ("pass", 0)),
        (("t", "value", "unique", False, None), ("pass", 0)),
        (("t", "season", "accepted_values", None, ["Verano", "verano"]), ("pass", 0)),
        (("t", "season", "accepted_values", None, ["Verano", None]), ("fail", 1)),
        (("t", "station_id", "accepted_values", None, None), ("fail", 2)),
        (("t", "value", "accepted_values", None, ["1.0"]), ("invalid", None)),
        (("T", "value", "not_null", None, None), ("invalid", None)),
        (("pooled", "season", "unique", True, None), ("invalid", None)),
    ]
    rules_df = table(
        spark, CHECK_RULES, [(n, *rule) for n, (rule, _) in enumerate(cases)]
    )
    tables = {
        "t": seasons_table(spark),
        "pooled": seasons_table(spark).drop("station_id"),
    }
    results_df = rules.run_rules(rules_df, tables).select(
        "rule_id", "status", "failures"
    )
    assert_rows(results_df, [(n, *expected) for n, (_, expected) in enumerate(cases)])


def test_finds_null_rows_and_duplicate_values(spark):
    assert_rows(rules.find_null_rows(seasons_table(spark), "season"), ROWS[3:])
    assert_rows(
        rules.find_duplicate_values(seasons_table(spark), "season"), [("Verano", 2)]
    )
    assert rules.find_duplicate_values(
        seasons_table(spark), "season", STATION_KEY
    ).isEmpty()
