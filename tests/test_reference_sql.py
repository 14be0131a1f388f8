"""Every job with reference SQL returns the same rows as the SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.compare import compare
from wattflow.plans.reference import reference_sql

NAMES = sorted(reference_sql())

BILLING_CHAIN = [
    "contract_spine", "change_points", "subscription_periods", "fixed_network_charge", "monthly_subscriptions",
    "canonical_readings", "reading_timeline", "energy_periods", "variable_network_charge", "monthly_energy",
    "monthly_billing", "reconcile_invoice_lines", "monthly_cta",
]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name):
    ok, msg = compare(spark, name, os.path.join(data_root, "sf0.001"))
    assert ok, msg
