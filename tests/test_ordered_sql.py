"""Jobs that depend on file order return the same rows as DuckDB SQL reading each row's file position."""

from __future__ import annotations

import os

import pytest

from riskroll.plans import applications, bureau, previous
from riskroll.plans.reference_sql import ORDERED
from tests.compare import assert_same

JOBS = {
    "fit_application_dictionary": applications.fit_application_dictionary_query,
    "encode_applications": applications.encode_applications_query,
    "balance_flags": bureau.balance_flags_query,
    "bureau_balance_rollup": bureau.bureau_balance_rollup_query,
    "bureau_features": bureau.bureau_features_query,
    "previous_app_features": previous.previous_app_features_query,
}


def test_every_ordered_sql_has_a_job():
    assert set(ORDERED) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(ORDERED))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_ordered_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    assert_same(JOBS[name](spark, base), base, ORDERED[name].replace("{dir}", base))
