"""Spec validation, spec-driven merges and the run schedule."""

import pytest

from tests.compare import assert_same
from versionary.plans import runs, runs_sql, staff_sql
from versionary.sources.tables import Workspace
from versionary.spec import SpecError


def test_spec_validation_matches_reference_sql(spark, sf001):
    assert_same(runs.spec_validation(spark, sf001), sf001, runs_sql.SPEC_VALIDATION)


def test_spec_validation_codes(spark, sf001):
    got = {r["spec_name"]: (r["is_valid"], list(r["errors"])) for r in runs.spec_validation(spark, sf001).collect()}
    assert got["staff"] == (True, [])
    assert got["staff_bad_policy"] == (False, ["bad_policy"])
    assert got["account_no_keys"] == (False, ["no_keys"])
    assert got["account_unknown_column"] == (False, ["unknown_column"])


def test_run_log_matches_reference_sql(spark, sf001):
    ws = Workspace(spark)
    assert_same(runs.scheduled_merge_runs(spark, sf001, workspace=ws), sf001, runs_sql.SCHEDULED_MERGE_RUNS)
    assert {"staff_dim_next", "account_dim_next"} <= set(ws.tables())


def test_merge_by_spec_writes_the_merge(spark, sf001):
    ws = Workspace(spark)
    assert_same(runs.merge_by_spec(spark, sf001, workspace=ws), sf001, staff_sql.STAFF_DIMENSION_MERGE)
    with pytest.raises(Exception):
        runs.merge_by_spec(spark, sf001, workspace=ws)


@pytest.mark.parametrize("spec,date", [("staff_bad_policy", "4/1/2015"), ("missing", "4/1/2015"),
                                       ("staff", "13/45/2014")])
def test_merge_by_spec_refuses_before_writing(spark, sf001, spec, date):
    ws = Workspace(spark)
    with pytest.raises((SpecError, ValueError)):
        runs.merge_by_spec(spark, sf001, spec, date, workspace=ws)
    assert ws.tables() == []


@pytest.mark.parametrize("date", ["2015-04-01", "4/1/15", "13/1/2015", ""])
def test_run_dates_in_other_forms_stop_the_job(spark, sf0001, date):
    with pytest.raises(ValueError):
        runs.merge_by_spec(spark, sf0001, "staff", date)
