"""Customer reports against their SQL restatements."""

from __future__ import annotations

import os

import pytest

from sqlcheck import assert_same, duck
from ledgerlens.plans import customers as c


@pytest.mark.parametrize("job,sql", [(c.cohort_retention_job, c.COHORT_RETENTION_SQL), (c.liquidity_usage_job, c.LIQUIDITY_USAGE_SQL)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customers_against_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), duck(root), sql)
