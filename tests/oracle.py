"""Compare reports with the SQL stated next to them, run on DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from clickstar.plans import (aggregates, audience, campaigns, changes, exports, history, ingest, labels, links, overview, pages,
                             products, profiles, quality, repairs, series, serving)
from clickstar.sources import preview

MODULES = [overview, campaigns, links, pages, audience, products, quality, exports, ingest, preview, changes, aggregates, labels,
           serving, history, profiles, series, repairs]


def stated_reports():
    """``{name: (function, sql)}`` for every report whose module states ``<NAME>_SQL``."""
    out = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[:-4].lower(), None)
                if callable(fn):
                    out[attr[:-4].lower()] = (fn, getattr(module, attr))
    return out


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if hasattr(v, "as_tuple"):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records):
    return Counter(tuple(norm(x) for x in r) for r in records)
