"""Every job with reference SQL returns the same rows as DuckDB running that SQL on the same tables."""

from __future__ import annotations

import os

import pytest

from riskroll.plans import applications, bureau, cards, installments, pos_cash, previous, quality
from riskroll.plans.reference_sql import ALL
from tests.compare import assert_same

JOBS = {
    "active_loans": bureau.active_loans_query,
    "loan_gaps": bureau.loan_gaps_query,
    "active_loan_counts": bureau.active_loan_counts_query,
    "bureau_debt_ratios": bureau.bureau_debt_ratios_query,
    "bureau_balance_status_counts": bureau.bureau_balance_status_counts_query,
    "status_roll_rates": bureau.status_roll_rates_query,
    "vintage_arrears_curve": bureau.vintage_arrears_curve_query,
    "bureau_status_as_of": bureau.bureau_status_as_of_query,
    "dedupe_balance_feed": bureau.dedupe_balance_feed_query,
    "top_exposure_applicants": bureau.top_exposure_applicants_query,
    "previous_status_pivot": previous.previous_status_pivot_query,
    "previous_decision_recency": previous.previous_decision_recency_query,
    "pos_cash_features": pos_cash.pos_cash_features_query,
    "pos_cash_dpd_stats": pos_cash.pos_cash_dpd_stats_query,
    "pos_cash_latest_status": pos_cash.pos_cash_latest_status_query,
    "pos_cash_status_cube": pos_cash.pos_cash_status_cube_query,
    "credit_card_utilization": cards.credit_card_utilization_query,
    "card_rolling_balance": cards.card_rolling_balance_query,
    "installment_payment_match": installments.installment_payment_match_query,
    "installments_lateness": installments.installments_lateness_query,
    "late_row_report": installments.late_row_report_query,
    "unseen_test_categories": applications.unseen_test_categories_query,
    "application_flag_features": applications.application_flag_features_query,
    "average_rank": applications.average_rank_query,
    "minmax_scale": applications.minmax_scale_query,
    "history_coverage": quality.history_coverage_query,
    "credit_card_features": cards.credit_card_features_query,
    "installments_mean_rollup": installments.installments_mean_rollup_query,
    "previous_app_nunique": previous.previous_app_nunique_query,
    "fill_missing_applications": applications.fill_missing_applications_query,
    "exact_key_skew": quality.exact_key_skew_query,
    "referential_integrity_report": quality.referential_integrity_report_query,
}


def test_every_sql_has_a_job():
    assert set(ALL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(ALL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    assert_same(JOBS[name](spark, base), base, ALL[name])
