"""A seven-click star small enough to check by hand, with redeliveries and exact copies.

The current rows (latest delivery per fact key) are the rows listed first; an
older delivery of click 2 with another value and an exact copy of click 1 are
added, and visit 3 is delivered twice.
"""

import datetime as dt
from decimal import Decimal

from clickstar.schema import SCHEMAS
from clickstar.star import Star

T1 = dt.datetime(2024, 2, 1, 0, 0, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2024, 1, 15, 0, 0, tzinfo=dt.timezone.utc)


def _d(x):
    return None if x is None else Decimal(x)


CLICKS = [
    (1, 20240106, 1, 1, 1, 1, 1, 1, 1, True, "10.00", "search", "cpc", "spring", "a", "soap"),
    (2, 20240106, 1, 1, 1, 1, 1, 2, 1, False, "2.50", "search", "cpc", "spring", "b", None),
    (3, 20240107, 2, 3, 1, 2, 2, 1, 2, True, "5.25", "", None, None, None, None),
    (4, 20240107, 2, 2, 2, 2, 3, 3, 2, None, None, None, None, None, None, None),
    (5, 20240109, 3, 1, 1, 1, 3, 4, 3, False, None, "email", None, None, None, None),
    (6, 20240110, 1, 1, None, 99, 1, 1, 1, True, "1.00", "email", None, None, None, None),
    (7, None, 2, None, 1, None, None, None, None, False, "4.00", None, None, None, None, None),
]
VISITS = [(1, 20240106, 1, 1, 10.0), (2, 20240107, 1, 1, None), (3, 20240109, 1, 2, 20.0), (4, 20240110, 1, 1, 60.0)]


def click_rows():
    rows = [r[:10] + (_d(r[10]),) + r[11:] + (T1,) for r in CLICKS]
    older = list(rows[1])
    older[10], older[16] = Decimal("99.00"), T0
    return rows + [rows[0], tuple(older)]


def visit_rows():
    rows = [r + (T1,) for r in VISITS]
    return rows + [VISITS[2] + (T0,)]


DIMS = {
    "dimdate": [(20240106, dt.date(2024, 1, 6), dt.datetime(2024, 1, 6, 9)),
                (20240107, dt.date(2024, 1, 7), dt.datetime(2024, 1, 7)),
                (20240108, dt.date(2024, 1, 8), dt.datetime(2024, 1, 8)),
                (20240109, dt.date(2024, 1, 9), dt.datetime(2024, 1, 9, 23))],
    "dimlink": [(1, "L1", "Alpha", "s/1", "shoppable"), (2, "L2", "Beta", "s/2", "qr"),
                (3, "L3", "Gamma", "s/3", None), (4, "L4", "Idle", "s/4", "qr")],
    "dimcampaign": [(1, "C1", "Spring"), (2, "C2", "Summer"), (3, "C1", "Spring v2")],
    "dimpage": [(1, "P1", "/a", "A"), (2, "P2", "/b", None), (3, "P3", "/c", "C")],
    "dimproduct": [(1, "SKU1", "Soap"), (2, "SKU2", "Tea"), (3, "SKU3", "Idle")],
    "dimretailer": [(1, "Acme"), (2, "Acme"), (3, "Bolt"), (4, "Idle")],
    "dimlocation": [(1, "India", "Punjab"), (2, "Pakistan", "Punjab"), (3, "", ""), (4, None, None)],
    "dimdevice": [(1, "mobile", "Safari"), (2, "desktop", "Chrome"), (3, None, "")],
}


def edge_frames(spark, clicks=None, visits=None):
    frames = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in DIMS.items()}
    frames["factlinkclicks"] = spark.createDataFrame(click_rows() if clicks is None else clicks,
                                                     SCHEMAS["factlinkclicks"])
    frames["factpagevisits"] = spark.createDataFrame(visit_rows() if visits is None else visits,
                                                     SCHEMAS["factpagevisits"])
    return frames


def edge_star(spark, **kw):
    return Star.from_frames(spark, edge_frames(spark, **kw))
