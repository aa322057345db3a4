"""Request validation."""

import pytest

from pricepanel.plans.request import ReportRequest


def test_valid_requests():
    ReportRequest(channels=["GROC"], grain="W", period_to=202504, periods_back=12, tags=["LA"], hierarchy_ids=[11])
    ReportRequest(channels=["GROC"], grain="monthly", period_to=202505, periods_back=6, item_ids=[1])


@pytest.mark.parametrize(
    "kwargs",
    [
        dict(channels=[], grain="W", period_to=1, periods_back=1, item_ids=[1]),
        dict(channels=["GROC"], grain="Q", period_to=1, periods_back=1, item_ids=[1]),
        dict(channels=["GROC"], grain="W", period_to=1, periods_back=0, item_ids=[1]),
        dict(channels=["GROC"], grain="W", period_to=1, periods_back=1),
        dict(channels=["GROC"], grain="W", period_to=1, periods_back=1, tags=["LA"]),
        dict(channels=["GROC"], grain="W", period_to=1, periods_back=1, tags=["LA"], hierarchy_ids=[1], item_ids=[1]),
        dict(channels=["GROC"], grain="W", period_to=1, periods_back=1, item_ids=[1], alphabet="0123456789"),
    ],
)
def test_invalid_requests(kwargs):
    with pytest.raises(ValueError):
        ReportRequest(**kwargs)
