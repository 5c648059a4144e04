"""Banking reports against their SQL restatements."""

from __future__ import annotations

import pytest

from sqlcheck import assert_same, duck
from ledgerlens.plans import banking as b

CASES = [
    (b.failed_by_payment_type_job, b.FAILED_BY_PAYMENT_TYPE_SQL),
    (b.high_value_transactions_job, b.HIGH_VALUE_TRANSACTIONS_SQL),
    (b.account_activity_job, b.ACCOUNT_ACTIVITY_SQL),
    (b.volume_by_currency_job, b.VOLUME_BY_CURRENCY_SQL),
    (b.failure_rate_by_payment_type_job, b.FAILURE_RATE_BY_PAYMENT_TYPE_SQL),
    (b.top_error_codes_job, b.TOP_ERROR_CODES_SQL),
    (b.hourly_volume_job, b.HOURLY_VOLUME_SQL),
    (b.error_rate_over_time_job, b.ERROR_RATE_OVER_TIME_SQL),
    (b.user_access_trail_job, b.USER_ACCESS_TRAIL_SQL),
    (b.unusual_access_volume_job, b.UNUSUAL_ACCESS_VOLUME_SQL),
    (b.audit_trail_gaps_job, b.AUDIT_TRAIL_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_banking_against_sql(spark, job, sql, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), duck(root), sql)
