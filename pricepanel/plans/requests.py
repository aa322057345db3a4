"""Named requests of the standard report runs.

The tag list deliberately includes tags that cannot resolve (a tag without an
``L``/``P`` prefix, a lower-case tag, a payload worth 0) and a repeated tag, so
that a standard run also shows how such requests behave.
"""

from pricepanel.plans.request import ReportRequest

# Tags and hierarchies of the standard tag-mode request.
STANDARD_TAGS = ("LM", "L16", "LCXX", "L10000000000007", "PD", "X1Z", "lm", "L0", "LM")
STANDARD_HIERARCHIES = (11, 12, 31)
STANDARD_CHANNELS = ("GROC", "LCON", "TOBA")
# Items of the standard item-mode request.
STANDARD_ITEMS = (5600000000011, 5600000000048, 5600000000085, 5600000000122, 5600000000012)

WEEKLY_TAG_REQUEST = ReportRequest(
    channels=STANDARD_CHANNELS,
    grain="W",
    period_to=202504,
    periods_back=12,
    tags=STANDARD_TAGS,
    hierarchy_ids=STANDARD_HIERARCHIES,
)

MONTHLY_TAG_REQUEST = ReportRequest(
    channels=STANDARD_CHANNELS,
    grain="M",
    period_to=202505,
    periods_back=6,
    tags=STANDARD_TAGS,
    hierarchy_ids=STANDARD_HIERARCHIES,
)

WEEKLY_ITEM_REQUEST = ReportRequest(
    channels=STANDARD_CHANNELS,
    grain="W",
    period_to=202504,
    periods_back=12,
    item_ids=STANDARD_ITEMS,
)

MONTHLY_ITEM_REQUEST = ReportRequest(
    channels=STANDARD_CHANNELS,
    grain="M",
    period_to=202505,
    periods_back=6,
    item_ids=STANDARD_ITEMS,
)
