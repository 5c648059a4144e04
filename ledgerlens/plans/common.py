"""Shared parameters of the ready-made jobs."""

from __future__ import annotations

from ledgerlens.functions.time import instant

# Reference clock of the jobs: windows such as "last 24 hours" end here.
NOW = instant("2026-12-01T00:00:00Z")

# Payment statuses counted as failures by the failure-rate report, and the
# wider set counted as errors by the error-rate reports.
FAILURE_STATUSES = ("failed", "rejected")
ERROR_STATUSES = ("failed", "rejected", "error")
SUCCESS_STATUSES = ("completed", "settled")

# Payment rails.
PAYMENT_TYPES = ("SWIFT", "SEPA", "CARD", "INTERNAL")
