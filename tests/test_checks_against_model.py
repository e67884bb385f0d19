"""Every per-rule check query, row by row, against the plain-Python model."""

import pytest

from countvault.plans.stages import Stages
from countvault.sources.landing import Landing
from tests.brute_force import Model, check_rows
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark):
    folder = f"{data_root()}/{request.param}"
    model = Model(folder)
    return check_rows(model), Stages(Landing.read(spark, folder)).validation


SIMPLE = ["leading_columns", "id_present", "id_unique", "length_present", "length_positive", "has_libraries",
          "library_ids_unique", "sheet_ids_unique"]


@pytest.mark.parametrize("name", SIMPLE)
def test_check(case, name):
    expected, v = case
    rows = getattr(v, name)().collect()
    got = {r.submission_id: (r.records_checked, r.records_failed) for r in rows}
    assert got == expected[name]
    assert all(r.check_name == name and r.status == ("PASS" if r.records_failed == 0 else "FAIL") for r in rows)


def test_required_columns(case):
    expected, v = case
    got = {r.submission_id: (r.records_checked, r.records_failed, list(r.missing_columns))
           for r in v.required_columns().collect()}
    assert got == expected["required_columns"]


def test_null_fraction(case):
    expected, v = case
    got = {r.submission_id: (r.sheet_rows, r.null_cells, r.fraction, r.status)
           for r in v.metadata_null_fraction().collect()}
    assert got.keys() == expected["metadata_null_fraction"].keys()
    for k, e in expected["metadata_null_fraction"].items():
        g = got[k]
        assert g[:2] == e[:2] and g[3] == e[3]
        assert (g[2] is None and e[2] is None) or g[2] == pytest.approx(e[2])


@pytest.mark.parametrize("rule", ["counts_present", "counts_non_negative", "counts_integral"])
def test_library_checks(case, rule):
    expected, v = case
    got = {(r.submission_id, r.position): (r.records_checked, r.records_failed, r.library_name)
           for r in v.counts_check(rule).collect()}
    assert got == expected[rule]


def test_reconcile(case):
    expected, v = case
    got = {(r.submission_id, r.sample_id): r.side for r in v.reconcile_samples().collect()}
    assert got == expected["reconcile"]
