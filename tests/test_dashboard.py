"""Dashboard selections: exact matching, null elements and empty lists (invented rows)."""

from __future__ import annotations

import pytest

from tidewater.operators.dashboard import selection_breakdowns, selection_kpis

LISTS = {"pclass": "classes", "sex": "sexes", "embark_town": "ports"}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        [(1, "female", "a", True), (1, "male", "a", False), (3, "male", None, False),
         (3, "male", "b", True), (2, "female", "b", False)],
        "pclass int, sex string, embark_town string, survived boolean")


@pytest.fixture(scope="module")
def selections(spark):
    return spark.createDataFrame(
        [(1, [1, 2, 3], ["female", "male"], ["a", "b", None]), (2, [], ["male"], ["a"]),
         (3, [3], ["Male"], ["b"]), (4, [1, 3, 3], ["male"], ["a", "b"])],
        "selection_id long, classes array<int>, sexes array<string>, ports array<string>")


def test_tiles(rows, selections):
    got = {r["selection_id"]: r for r in selection_kpis(rows, selections, "survived", "selection_id",
                                                          LISTS).collect()}
    assert (got[1]["shown"], got[1]["rate"], got[1]["total"]) == (5, 0.4, 5)
    assert (got[1]["worst_class"], got[1]["worst_rate"]) == (2, 0.0)
    assert (got[2]["shown"], got[2]["rate"], got[2]["worst_class"]) == (0, 0.0, None)
    assert got[3]["shown"] == 0
    assert (got[4]["shown"], got[4]["worst_class"], got[4]["worst_rate"]) == (2, 1, 0.0)


def test_breakdowns(rows, selections):
    got = selection_breakdowns(rows, selections, "survived", "selection_id", LISTS).collect()
    assert {r["selection_id"] for r in got} == {1, 4}
    by = {(r["selection_id"], r["dimension"], r["segment"]): (r["n"], r["rate"]) for r in got}
    assert by[(1, "embark_town", "a")] == (2, 0.5)
    assert (1, "embark_town", None) not in by
    assert all(r["overall_rate"] == pytest.approx(0.4) for r in got)
