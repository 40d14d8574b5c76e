"""Tests of the target tables written by the registration, merge and repair jobs."""

from __future__ import annotations

import shutil
from dataclasses import replace

import pytest
from adtally.plans import entities, loads, reconciliation
from tests.builders import SECONDS_PER_DAY
from tests.support import assert_same_rows


@pytest.fixture
def own_dir(odd_dir, tmp_path) -> str:
    """Copy the edge-case dataset for use as both source and target, so each job reads the previous job's output."""
    return str(shutil.copytree(odd_dir, tmp_path / "data"))


@pytest.mark.parametrize(
    "job",
    [
        entities.register_campaigns,
        entities.register_orders,
        entities.register_creatives,
    ],
)
def test_registration_is_idempotent(spark, own_dir, job):
    first_run_df = job(spark, own_dir, own_dir)
    second_run_df = job(spark, own_dir, own_dir)

    assert (
        not first_run_df.filter("is_new").isEmpty()
        and second_run_df.filter("is_new").isEmpty()
    )
    assert_same_rows(second_run_df.drop("is_new"), first_run_df.drop("is_new"))


@pytest.mark.parametrize(
    "job",
    [
        entities.register_creatives,
    ],
)
def test_job_creates_no_orphaned_foreign_keys(spark, odd_dir, own_dir, job):
    job(spark, own_dir, own_dir)

    assert_same_rows(
        reconciliation.audit_orphans(spark, own_dir),
        reconciliation.audit_orphans(spark, odd_dir),
    )
