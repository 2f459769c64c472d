"""Default parameters of the jobs.  Every job takes these as keyword arguments."""

import datetime as _dt

# Day the paid-order window ends on when a caller gives none: the last day of the
# payment history the jobs were built against.  Production runs pass as_of explicitly.
DEFAULT_AS_OF = _dt.date(2024, 12, 31)

# Earlier directory date used by the segment-change job when none is given.
DEFAULT_EARLIER_AS_OF = _dt.date(2024, 6, 30)

LOOKBACK_MONTHS = 12          # paid-order window length, in calendar months
VIP_COUNT = 25                # size of the VIP segment (top businesses by paid EUR)
MAX_ATTEMPTS = 5              # model attempts per ticket before it counts as failed

# Business segments in routing priority order.
SEGMENT_ORDER = ("vip", "verified", "previously_verified", "unverified")

# Route files are named '<segment>_conversations.csv'.
ROUTE_FILE_SUFFIX = "_conversations.csv"

# Base URLs of the spreadsheet hyperlink formulas in report exports.
TICKET_BASE_URL = "https://support.example.test/agent/tickets/"
BUSINESS_BASE_URL = "https://admin.example.test/businesses/"
