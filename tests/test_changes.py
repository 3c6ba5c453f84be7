"""Differences between two stored versions of a mart."""

from __future__ import annotations

from statmart.operators.changes import mart_changes


def test_changes_with_repeats_and_null_keys(spark):
    def row(version, date, value, area=None, section="G"):
        return (1, version, date, "sales", area, section, "name", 37, "division", value, "yen")

    rows = [
        row(1, "2020-01-01", 5), row(2, "2020-01-01", 5),
        row(1, "2020-02-01", 5), row(2, "2020-02-01", 5), row(2, "2020-02-01", 5),
        row(1, "2020-03-01", None), row(2, "2020-03-01", 7, area="x"), row(3, "2020-04-01", 1),
        row(1, "2020-05-01", 2), row(2, "2020-05-01", 2, section="H"),
    ]
    schema = ("mart_id long, version int, date string, item string, area string, large_category string, large_category_name string,"
              " middle_category long, middle_category_name string, value long, unit string")
    found = mart_changes(spark.createDataFrame(rows, schema)).collect()
    got = sorted((r.date, r.area or "", r.change, r.old_rows, r.new_rows, r.old_value, r.new_value) for r in found)
    assert got == [
        ("2020-02-01", "", "changed", 1, 2, 5, 10), ("2020-03-01", "", "removed", 1, 0, None, None),
        ("2020-03-01", "x", "added", 0, 1, None, 7), ("2020-05-01", "", "changed", 1, 1, 2, 2)]
