"""Declared schemas of the click star and the metadata of its entities.

The star has two fact feeds (link clicks and page visits, delivered with a
load timestamp and possibly more than once) and eight dimensions keyed by a
unique BIGINT surrogate key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLICKS = "factlinkclicks"
VISITS = "factpagevisits"

SCHEMAS: dict[str, T.StructType] = {
    CLICKS: _struct(
        ("clickfactkey", _L), ("datekey", _I), ("linkkey", _L), ("campaignkey", _L),
        ("pagekey", _L), ("productkey", _L), ("retailerkey", _L), ("locationkey", _L),
        ("devicekey", _L), ("is_atc_click", T.BooleanType()), ("click_value", T.DecimalType(18, 2)),
        ("utm_source", _S), ("utm_medium", _S), ("utm_campaign", _S), ("utm_content", _S),
        ("utm_term", _S), ("loaded_at", T.TimestampType()),
    ),
    VISITS: _struct(
        ("pagevisitfactkey", _L), ("datekey", _I), ("pagekey", _L), ("campaignkey", _L),
        ("time_on_page", T.DoubleType()), ("loaded_at", T.TimestampType()),
    ),
    "dimdate": _struct(("datekey", _I), ("fulldate", T.DateType()), ("datetime", T.TimestampNTZType())),
    "dimlink": _struct(
        ("linkkey", _L), ("link_natural_key", _S), ("link_name", _S), ("short_link_url", _S),
        ("link_type_name", _S),
    ),
    "dimcampaign": _struct(("campaignkey", _L), ("campaign_natural_key", _S), ("campaign_name", _S)),
    "dimpage": _struct(("pagekey", _L), ("page_natural_key", _S), ("page_url", _S), ("page_title", _S)),
    "dimproduct": _struct(("productkey", _L), ("product_id", _S), ("product_name", _S)),
    "dimretailer": _struct(("retailerkey", _L), ("retailer_name", _S)),
    "dimlocation": _struct(("locationkey", _L), ("country_name", _S), ("state_name", _S)),
    "dimdevice": _struct(("devicekey", _L), ("device_type", _S), ("browser", _S)),
}

FACTS = (CLICKS, VISITS)
DIMENSIONS = tuple(n for n in SCHEMAS if n not in FACTS)
TABLES = tuple(SCHEMAS)

# Fact key and delivery-order column of each fact feed.
FACT_KEY = {CLICKS: "clickfactkey", VISITS: "pagevisitfactkey"}
LOAD_TIME = "loaded_at"


@dataclass(frozen=True)
class Entity:
    """A dimension that reports can be scoped to by one of its text columns."""

    dimension: str
    key: str
    lookup: str


ENTITIES: dict[str, Entity] = {
    "campaign": Entity("dimcampaign", "campaignkey", "campaign_natural_key"),
    "link": Entity("dimlink", "linkkey", "link_natural_key"),
    "page": Entity("dimpage", "pagekey", "page_natural_key"),
    "product": Entity("dimproduct", "productkey", "product_id"),
    "retailer": Entity("dimretailer", "retailerkey", "retailer_name"),
}

# Foreign keys of each fact and the dimension each one points to.
FOREIGN_KEYS: dict[str, list[tuple[str, str]]] = {
    CLICKS: [
        ("datekey", "dimdate"), ("linkkey", "dimlink"), ("campaignkey", "dimcampaign"),
        ("pagekey", "dimpage"), ("productkey", "dimproduct"), ("retailerkey", "dimretailer"),
        ("locationkey", "dimlocation"), ("devicekey", "dimdevice"),
    ],
    VISITS: [("datekey", "dimdate"), ("pagekey", "dimpage"), ("campaignkey", "dimcampaign")],
}

# UTM tag names accepted by reports, mapped to the click column holding them.
UTM_TAGS: dict[str, str] = {
    "source": "utm_source",
    "medium": "utm_medium",
    "campaign_name": "utm_campaign",
    "content": "utm_content",
    "term": "utm_term",
}

# Geographic levels accepted by the hotspot report.
GEO_LEVELS: dict[str, str] = {"country": "country_name", "state": "state_name"}


def ddl(name: str) -> str:
    """The table's schema as a Spark DDL string."""
    return SCHEMAS[name].simpleString()[len("struct<"):-1].replace(":", " ")
