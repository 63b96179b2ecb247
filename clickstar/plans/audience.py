"""Audience reports: clicks by place, device, browser, hour and weekday.

"Audience" means click counts, not distinct people. Hours and weekdays are read
from the calendar's wall-clock timestamp, never shifted by a time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.measures import day_name, day_of_week, hour_label, n_rows
from clickstar.operators.aggregate import breakdown
from clickstar.operators.nesting import positioned
from clickstar.operators.scope import calendared, date_window, given
from clickstar.plans.oracle_sql import WITH_CURRENT
from clickstar.star import Star


def _clicks(star: Star, start_date, end_date) -> DataFrame:
    return star.windowed("factlinkclicks", lambda f: date_window(f, star.dimdate, start_date, end_date))


def audience_country(spark, source, start_date=None, end_date=None) -> DataFrame:
    """Clicks per country name; NULL dropped, ``''`` kept."""
    star = Star.of(spark, source)
    return breakdown(_clicks(star, start_date, end_date), star.dimlocation, "locationkey", "country_name")


def audience_state(spark, source, country_name=None, start_date=None, end_date=None) -> DataFrame:
    """Clicks per state name (equal names merge across countries), optionally in one country."""
    star = Star.of(spark, source)
    places = star.dimlocation
    if given(country_name):
        places = places.where(F.col("country_name") == F.lit(country_name))
    return breakdown(_clicks(star, start_date, end_date), places, "locationkey", "state_name")


def audience_device(spark, source, start_date=None, end_date=None) -> DataFrame:
    """Clicks per device type; NULL dropped."""
    star = Star.of(spark, source)
    return breakdown(_clicks(star, start_date, end_date), star.dimdevice, "devicekey", "device_type")


def audience_browser(spark, source, start_date=None, end_date=None) -> DataFrame:
    """Clicks per browser; NULL dropped."""
    star = Star.of(spark, source)
    return breakdown(_clicks(star, start_date, end_date), star.dimdevice, "devicekey", "browser")


def audience_country_device(spark, source, start_date=None, end_date=None) -> DataFrame:
    """Clicks per (country name, device type): the audience cross-tab."""
    star = Star.of(spark, source)
    per = _clicks(star, start_date, end_date).groupBy("locationkey", "devicekey").agg(n_rows().alias("n"))
    return (per.join(star.dimlocation.select("locationkey", "country_name"), "locationkey")
            .join(star.dimdevice.select("devicekey", "device_type"), "devicekey")
            .where(F.col("country_name").isNotNull() & F.col("device_type").isNotNull())
            .groupBy("country_name", "device_type").agg(F.sum("n").alias("value"))
            .orderBy(F.col("value").desc(), "country_name", "device_type"))


def _per_calendar_row(star: Star, start_date, end_date) -> DataFrame:
    """Clicks counted per calendar row (day key), with the row's wall-clock timestamp."""
    clicks = star.windowed("factlinkclicks", lambda f: calendared(f, star.dimdate, start_date, end_date))
    per = clicks.groupBy("datekey").agg(n_rows().alias("n"))
    return per.join(star.dimdate.select("datekey", "datetime"), "datekey")


def audience_time_of_day(spark, source, start_date=None, end_date=None) -> DataFrame:
    """Clicks per hour of the calendar timestamp, labelled ``HH:00``, in hour order."""
    rows = _per_calendar_row(Star.of(spark, source), start_date, end_date)
    return (rows.groupBy(F.hour("datetime").alias("hour")).agg(F.sum("n").alias("value"))
            .orderBy("hour").select(hour_label("hour").alias("category"), "value"))


def audience_day_of_week(spark, source, start_date=None, end_date=None) -> DataFrame:
    """Clicks per weekday name of the calendar timestamp, Sunday first."""
    rows = _per_calendar_row(Star.of(spark, source), start_date, end_date)
    return (rows.groupBy(day_of_week("datetime").alias("dow"), day_name("datetime").alias("category"))
            .agg(F.sum("n").alias("value")).orderBy("dow").select("category", "value"))


def audience_day_of_week_nested(spark, source, start_date=None, end_date=None) -> DataFrame:
    """The weekday breakdown as one ordered list, flattened with positions 1..n (at most 7 rows)."""
    rows = _per_calendar_row(Star.of(spark, source), start_date, end_date)
    per_day = rows.groupBy(day_of_week("datetime").alias("dow"), day_name("datetime").alias("category")).agg(
        F.sum("n").alias("value"))
    return positioned(per_day, [F.col("dow")]).select("position", "category", "value").orderBy("position")


def _geo(label: str, keep_empty: bool = True) -> str:
    cond = f"g.{label} IS NOT NULL" if keep_empty else f"g.{label} <> ''"
    return (WITH_CURRENT + f"SELECT g.{label} AS category, count(*) AS value FROM c JOIN dimlocation g USING (locationkey) "
            f"WHERE {cond} GROUP BY 1 ORDER BY value DESC, category")


AUDIENCE_COUNTRY_SQL = _geo("country_name")
AUDIENCE_STATE_SQL = _geo("state_name")
AUDIENCE_DEVICE_SQL = WITH_CURRENT + (
    "SELECT g.device_type AS category, count(*) AS value FROM c JOIN dimdevice g USING (devicekey) "
    "WHERE g.device_type IS NOT NULL GROUP BY 1 ORDER BY value DESC, category")
AUDIENCE_BROWSER_SQL = WITH_CURRENT + (
    "SELECT g.browser AS category, count(*) AS value FROM c JOIN dimdevice g USING (devicekey) "
    "WHERE g.browser IS NOT NULL GROUP BY 1 ORDER BY value DESC, category")
AUDIENCE_COUNTRY_DEVICE_SQL = WITH_CURRENT + (
    "SELECT g.country_name, d.device_type, count(*) AS value FROM c JOIN dimlocation g USING (locationkey) "
    "JOIN dimdevice d USING (devicekey) WHERE g.country_name IS NOT NULL AND d.device_type IS NOT NULL GROUP BY 1, 2")
AUDIENCE_TIME_OF_DAY_SQL = WITH_CURRENT + (
    "SELECT lpad(hour(d.datetime)::VARCHAR, 2, '0') || ':00' AS category, count(*) AS value "
    "FROM c JOIN dimdate d USING (datekey) GROUP BY hour(d.datetime) ORDER BY hour(d.datetime)")
AUDIENCE_DAY_OF_WEEK_SQL = WITH_CURRENT + (
    "SELECT dayname(d.datetime) AS category, count(*) AS value FROM c JOIN dimdate d USING (datekey) "
    "GROUP BY dayofweek(d.datetime), 1 ORDER BY dayofweek(d.datetime)")
AUDIENCE_DAY_OF_WEEK_NESTED_SQL = WITH_CURRENT + (
    "SELECT row_number() OVER (ORDER BY dayofweek(d.datetime))::INT AS position, dayname(d.datetime) AS category, "
    "count(*) AS value FROM c JOIN dimdate d USING (datekey) GROUP BY dayofweek(d.datetime), 2 ORDER BY 1")


def audience_state_in_country(spark, source, country_name="Kastrel", start_date=None, end_date=None) -> DataFrame:
    """Clicks per state name within one country (exact name)."""
    return audience_state(spark, source, country_name, start_date, end_date)


AUDIENCE_STATE_IN_COUNTRY_SQL = WITH_CURRENT + (
    "SELECT g.state_name AS category, count(*) AS value FROM c JOIN dimlocation g USING (locationkey) "
    "WHERE g.state_name IS NOT NULL AND g.country_name = 'Kastrel' GROUP BY 1 ORDER BY value DESC, category")
