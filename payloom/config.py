"""Business codes shared by all jobs."""

from datetime import date, timedelta

# Agent code and currency of the bank that runs the jobs.
HOME_AGENT = "CA000010"
HOME_CURRENCY = "CAD"

# The feed uses both short and long credit/debit codes. Ledger matching recognizes only the
# short credit code, and the record rules recognize only the long codes.
SHORT_CREDIT, SHORT_DEBIT = "C", "D"
LONG_CREDIT, LONG_DEBIT = "CRDT", "DBIT"

# Type and source ID of the reference data rows used to look up bank names.
BANK_TYP = "financial_institution_number"
BANK_SOURCE_ID = "CERTAPAY"

# Type, source ID and source code of the reference data rows that map the feed's source system.
SYSTEM_TYP = "source_system"
SYSTEM_SOURCE_ID = "RDM_DFLT"
SYSTEM_SOURCE_CD = "CERTAPAY"

# Fallback value for code lookups with no match.
UNKNOWN = "UNKN"

# Payment statuses and fraud check outcomes.
OPEN_STATUSES = ("PENDING", "ACCEPTED")
SETTLED = "SETTLED"
ALLOWED, HELD, BLOCKED = "ALLOW", "HOLD", "BLOCK"

# Operation type of a booking that reverses another.
REVERSAL = "REVERSAL"

# Business days follow Eastern standard time all year, without daylight saving.
POSTING_OFFSET = timedelta(hours=-5)

# Transfers at or above this threshold must be reported.
REPORTING_LIMIT = 10_000

# Default processing date for jobs, fixed so that runs are reproducible.
# The CLI defaults to today's date instead.
DEFAULT_PROCESSING_DATE = date(2024, 7, 1)
