"""Business constants of the refund audit.

Every value here is a policy or planning parameter.  Functions take them as
keyword arguments with these defaults, so a run can override any of them.
"""

# Refund reason codes of the policy list, in their published order.
REASON_CODES = (
    "GW-OTHER", "DOA-REPL", "LOST-TRANSIT", "DUP-PAYMENT",
    "CANCEL", "PRICE-ADJ", "RETURN-QC-OK", "WTY-BUYBACK",
)

# The new helpdesk stores rupees and wins de-duplication; the legacy system stores paise.
PREFERRED_SOURCE = "helpdesk"
LEGACY_SOURCE = "legacy_fd"
LEGACY_DIVISOR = 100

# Statuses that count as attended (exact, case-sensitive).
ATTENDED_STATUSES = ("resolved", "closed")

# Catch-all reason code and the goodwill cap in rupees above which it needs review.
CATCH_ALL_CODE = "GW-OTHER"
GOODWILL_CAP = 500

# Replacement cost of a unit: unit cost plus this handling amount in rupees.
REPLACEMENT_EXTRA_COST = 340

# Peer comparison: |z| above this is outside the normal range; reason mix needs this many refunds.
OUTLIER_Z = 3.0
MIN_REFUNDS_FOR_MIX = 15

# Run-rate window for the business case, and the planning target rate.
RUN_RATE_QUARTERS = ("2025Q4", "2026Q1", "2026Q2")
TARGET_RATE = 0.01
RESIDUAL_RATES = (0.05, 0.03, 0.02, 0.01, 0.00)

# Review sampling plan per stratum, and its seed.
SAMPLE_PLAN = {"confirmed": 10, "likely": 10, "ambiguous": 8, "not_confirmed": 12}
SAMPLE_SEED = 2026
REVIEW_TARGET_N = 40
REVIEW_LABELS = ("confirmed", "likely", "ambiguous", "not_confirmed")
POSITIVE_LABELS = ("confirmed", "likely")
CONFIDENCE_LEVELS = ("high", "medium", "low")
REVIEWER_TYPES = ("independent", "author", "ai_assistant")

# Review workload planning figures.
TICKETS_PER_WEEK = 650
WEEKS_PER_MONTH = 4.33
MINUTES_PER_CASE = 3
HOURLY_RATE = 165

# Largest dimension, in rows, that is broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000
