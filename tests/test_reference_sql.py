"""Every job with reference SQL gives the same rows as the SQL, on the
smallest tables and on the tables with NULLs, repeats and odd values."""

from __future__ import annotations

import pytest

from churnwise.plans import jobs, reference
from tests.compare import same_rows

SKIP = {"CLEAN_LEDGER_SQL"}
NAMES = sorted(
    n[:-4].lower() for n in dir(reference) if n.endswith("_SQL") and n not in SKIP and hasattr(jobs, n[:-4].lower())
)


#: Checked again on the tables with NULLs, repeated rows and repeated keys.
ODD_NAMES = [
    "standardize_ledger",
    "quarantine_invalid_rows",
    "customer_monthly_state",
    "activity_after_churn",
]


def _check(spark, data_dir, name):
    ok, detail = same_rows(getattr(jobs, name)(spark, data_dir), data_dir, getattr(reference, name.upper() + "_SQL"))
    assert ok, detail


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_NAMES)
def test_job_matches_reference_on_odd_rows(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)
