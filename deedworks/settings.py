"""Business constants that each brokerage can customise."""

from datetime import date
from decimal import Decimal

# Default business date for jobs. It is never derived from the system clock.
BUSINESS_DATE = date(2025, 10, 1)

# String replacements that derive an office code from its name, applied in order.
OFFICE_CODE_REWRITES = ((" ", ""), ("Zelvora", "ZE"), ("Estates", ""))

# Defaults for values missing from the feed.
OFFICE_EMAIL_SUFFIX = ".example"
CLIENT_EMAIL_SUFFIX = "@email.example"
PLACEHOLDER_PHONE = "(000) 000-0000"
DEFAULT_CITY = "New York"
DEFAULT_STATE = "NY"
DEFAULT_ZIP_CODE = "10001"

# Fraction of the price booked as commission when a deal completes without one.
COMPLETION_COMMISSION_RATE = Decimal("0.06")

# Leads with a budget below this threshold are classified as rental leads.
RENTAL_BUDGET_LIMIT = 50_000

# Lease duration used when the lease dates are missing.
DEFAULT_LEASE_DAYS = 365
