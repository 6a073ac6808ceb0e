"""Categorical values from the source systems, in normalised form."""

# Allowed values for each validated column.
INDUSTRIES = (
    "School",
    "Private Education",
    "Library",
    "University",
    "Training Provider",
    "Further Education",
    "Other",
)
STATUSES = (
    "trial",
    "active",
    "past_due",
    "paused",
    "voluntary_churn",
    "delinquent_churn",
)
PLANS = ("Small", "Medium", "Large", "Bespoke")
EVENT_TYPES = (
    "trial_start",
    "converted",
    "renewal",
    "upgrade",
    "downgrade",
    "voluntary_churn",
    "delinquent_churn",
    "reactivation",
    "payment_failed",
    "payment_recovered",
    "cancellation_scheduled",
)
USAGE_CATEGORIES = ("Cognitive", "Theoretical", "Technical")

# Statuses of a company that still has access.
LIVE_STATUSES = ("active", "past_due", "paused")
# Each churn type is both a status and an event type.
CHURN_TYPES = ("voluntary_churn", "delinquent_churn")
# Events that change monthly recurring revenue (MRR). Renewals leave it unchanged.
MRR_CHANGE_TYPES = ("converted", "reactivation", "upgrade", "downgrade")
# Events that bill the company.
BILLING_TYPES = ("converted", "renewal", "upgrade", "downgrade", "reactivation")

REPORTING_CURRENCY = "GBP"
