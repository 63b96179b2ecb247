"""Every dashboard report from one pass over each stored fact.

The facts are added up once under a handful of groupings: per day and link, per
day and campaign, and so on. The totals are stored with their members' labels. All
reports are sums over them, so each row of totals states its share in every report
that it counts towards, and one more aggregation gives all reports together. More
reports add no further scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.functions.measures import date_key, day_name, hour_label, n_rows, percent, to_date
from clickstar.operators.aggregate import by_groupings, click_measures
from clickstar.plans import audience, campaigns, links, overview, pages, products
from clickstar.plans.ingest import build_current_star
from clickstar.schema import ENTITIES
from clickstar.session import scratch_path, write_shared
from clickstar.star import Star

# Per member kind: its dimension, key, the column that names an entity, and up to two labels that reports group by.
MEMBERS = {k: (e.dimension, e.key, e.lookup, None, None) for k, e in ENTITIES.items()} | {
    "link": ("dimlink", "linkkey", "link_natural_key", "link_type_name", None),
    "location": ("dimlocation", "locationkey", None, "country_name", "state_name"),
    "device": ("dimdevice", "devicekey", None, "device_type", "browser")}
# Totals of two keys: the first one's kind scopes a report, the second one is ranked or listed.
PAIRS = {"campaign links": ("campaign", "link"), "retailer products": ("retailer", "product")}
# The entities that reports of one entity are about.
CHOSEN = {"campaign": campaigns.DEFAULT_CAMPAIGN, "link": links.DEFAULT_LINK, "page": pages.DEFAULT_PAGE,
          "product": products.DEFAULT_PRODUCT, "retailer": products.DEFAULT_RETAILER}
VISITED = ("page", "campaign")
PAGE_SIZE = 20


def fact_totals(star: Star, chosen: dict[str, list[int]]) -> DataFrame:
    """Clicks, add-to-cart clicks, value and visits of the current facts, per grouping.

    Returns ``(grouping, kind, key, other, tag, datekey, ...)``: ``kind`` and ``key``
    name the member, ``other`` the second key of a pair, ``tag`` a UTM source.

    Reports compare all links, products and retailers, and the visits of all pages. Of
    campaigns, pages' clicks, pairs and tags they only show those of the ``chosen`` keys per
    kind, so the others are added up under a NULL key instead of one by one.
    """
    key = {kind: member[1] for kind, member in MEMBERS.items()}
    if_chosen = lambda kind, k: F.when(F.col(key[kind]).isin(chosen[kind]), F.col(k))
    groupings = {kind: ("datekey", k) for kind, k in key.items()} | {
        name: (key[a], name) for name, (a, _) in PAIRS.items()} | {"campaign tags": ("campaignkey", "utm_source")}
    clicks = star.clicks.withColumns({name: if_chosen(a, key[b]) for name, (a, b) in PAIRS.items()} | {
        key[kind]: if_chosen(kind, key[kind]) for kind in VISITED} | {"utm_source": if_chosen("campaign", "utm_source")})
    clicks = by_groupings(clicks, groupings, click_measures())
    is_in = lambda name: F.col("grouping") == name
    first = {**{k: k for k in key}, **{name: a for name, (a, _) in PAIRS.items()}, "campaign tags": "campaign"}
    own = F.coalesce(*[F.when(is_in(name), F.col(key[kind])) for name, kind in first.items()])
    kinds = F.coalesce(*[F.when(is_in(name), F.lit(kind)) for name, kind in first.items()])
    other = F.coalesce(*PAIRS)
    clicks = clicks.select("grouping", kinds.alias("kind"), own.alias("key"), other.alias("other"),
                           F.col("utm_source").alias("tag"), "datekey", "clicks", "atc_clicks", "value_sum")
    visits = star.visits.withColumn("campaignkey", if_chosen("campaign", "campaignkey"))
    visits = by_groupings(visits, {k: ("datekey", key[k]) for k in VISITED}, [n_rows().alias("visits")])
    visits = visits.select(F.concat("grouping", F.lit(" visits")).alias("grouping"), F.col("grouping").alias("kind"),
                           F.coalesce(*[key[k] for k in VISITED]).alias("key"), "datekey", "visits")
    return clicks.unionByName(visits, allowMissingColumns=True)


def members(star: Star) -> DataFrame:
    """``(kind, key, entity, first, second)`` of every dimension row that reports refer to."""
    rows = None
    for kind, (dimension, key, *labels) in MEMBERS.items():
        named = [(F.col(c) if c else F.lit(None)).cast("string").alias(n) for c, n in zip(labels, ("entity", "first", "second"))]
        own = star.table(dimension).select(F.lit(kind).alias("kind"), F.col(key).alias("key"), *named)
        rows = own if rows is None else rows.unionByName(own)
    return rows.withColumn("known", F.lit(True))


def report_shares(start, end) -> list[tuple[str, Column, Column | None, Column | None, Column, Column | None]]:
    """``(report, which totals count, label, date, amount, base of a rate)`` of every report but the leaderboards."""
    c = F.col
    of = lambda grouping: c("grouping") == grouping
    day, clicks, atc, value, visits = c("fulldate"), c("clicks"), c("atc_clicks"), c("value_sum"), c("visits")
    window, on_calendar = day.between(to_date(start), to_date(end)), day.isNotNull()
    # Any grouping by day and one key covers all facts; campaigns have the fewest rows, as most are added up together.
    all_clicks, all_visits = of("campaign"), of("campaign visits")
    shares = [("overview_total_clicks", all_clicks & c("datekey").between(date_key(start), date_key(end)), None, None, clicks, None),
              ("overview_total_atc_clicks", all_clicks & window, None, None, atc, None),
              ("overview_total_page_visits", all_visits & window, None, None, visits, None),
              ("overview_page_ctr", all_clicks & window, None, None, clicks, F.lit(0)),
              ("overview_page_ctr", all_visits & window, None, None, F.lit(0), visits),
              ("overview_total_link_value", all_clicks & window, None, None, value, None),
              ("overview_click_trends", all_clicks & window, F.lit("Overall"), day, clicks, None),
              ("links_click_trends", all_clicks & window, F.lit("Overall"), day, clicks, None),
              ("overview_click_trends_by_type", of("link") & c("known") & window, c("first"), day, clicks, None),
              ("overview_link_type_performance", of("link") & c("known"), c("first"), None, clicks, None),
              ("overview_geo_hotspots", of("location") & (c("first") != ""), c("first"), None, clicks, None),
              ("overview_geo_hotspots_state", of("location") & (c("second") != ""), c("second"), None, clicks, None),
              ("audience_time_of_day", all_clicks & on_calendar, hour_label(F.hour("datetime")), None, clicks, None),
              ("audience_day_of_week", all_clicks & on_calendar, day_name("datetime"), None, clicks, None)]
    for report, kind, label in (("audience_country", "location", "first"), ("audience_state", "location", "second"),
                                ("audience_device", "device", "first"), ("audience_browser", "device", "second")):
        shares.append((report, of(kind) & c(label).isNotNull(), c(label), None, clicks, None))
    typed = of("link") & (c("first") == links.DEFAULT_LINK_TYPE)
    shares += [("links_total_clicks", typed, None, None, clicks, None), ("links_total_atc_clicks", typed, None, None, atc, None),
               ("links_conversion_rate", typed, None, None, atc, clicks)]
    for kind, entity in CHOSEN.items():
        own = of(kind) & (c("entity") == entity)
        shares += [("campaign_total_clicks" if kind == "campaign" else f"{kind}_clicks", own, None, None, clicks, None),
                   (f"{kind}_click_trends", own & on_calendar, None, day, clicks, None)]
        if kind in ("product", "retailer"):
            shares.append((f"{kind}_atc_clicks", own, None, None, atc, None))
        if kind in VISITED:
            seen = of(f"{kind} visits") & (c("entity") == entity)
            rate = f"{kind}_page_ctr" if kind == "campaign" else "page_ctr"
            shares += [(rate, own & on_calendar, None, None, clicks, F.lit(0)), (rate, seen & on_calendar, None, None, F.lit(0), visits),
                       ("campaign_total_page_visits" if kind == "campaign" else "page_visits", seen, None, None, visits, None)]
            if kind == "page":
                shares.append(("page_visit_trends", seen & on_calendar, None, day, visits, None))
    own = c("entity") == campaigns.DEFAULT_CAMPAIGN
    return shares + [("campaign_total_atc_clicks", of("campaign") & own, None, None, atc, None),
                     ("campaign_total_link_value", of("campaign") & own, None, None, value, None),
                     ("campaign_utm_performance", of("campaign tags") & own & (c("tag") != ""), c("tag"), None, clicks, None)]


def labelled_totals(totals: DataFrame) -> DataFrame:
    """Totals added up over the members that differ in no label or chosen entity, as sums over labels need no keys."""
    entity = F.when(F.col("entity").isin([*CHOSEN.values()]), F.col("entity")).alias("entity")
    measures = [F.sum(n).alias(n) for n in ("clicks", "atc_clicks", "value_sum", "visits")]
    return totals.groupBy("grouping", "known", entity, "first", "second", "tag", "datekey", "fulldate", "datetime").agg(*measures)


def summed_reports(spark: SparkSession, totals: DataFrame, shares: list[tuple]) -> DataFrame:
    """``(report, label, date, value)``: the reports that ``shares`` of ``totals`` add up to; KPIs without facts are 0."""
    amount = lambda x: F.lit(x).cast("decimal(38,2)")
    structs = [F.when(counts, F.struct(F.lit(report).alias("report"), F.lit(label).cast("string").alias("label"),
                                       F.lit(date).cast("date").alias("date"), amount(n).alias("amount"), amount(base).alias("base")))
               for report, counts, label, date, n, base in shares]
    rows = totals.select(F.explode(F.filter(F.array(*structs), lambda x: x.isNotNull())).alias("x")).select("x.*")
    single = {report for report, _, label, date, _, _ in shares if label is None and date is None}
    rates = [report for report, *_, base in shares if base is not None]
    nothing = spark.createDataFrame([(r,) for r in sorted(single)], "report string").withColumn("amount", amount(0))
    sums = rows.unionByName(nothing, allowMissingColumns=True).groupBy("report", "label", "date").agg(
        F.sum("amount").alias("amount"), F.sum("base").alias("base"))
    value = F.when(F.col("report").isin(rates), percent("amount", "base")).otherwise(F.col("amount").cast("double"))
    return sums.select("report", "label", "date", value.alias("value"))


def leaderboards(totals: DataFrame, dims: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """The first page of every leaderboard: ``(report, label, date, value)``, the label being a surrogate key.

    Spark keeps the best rows of each board within every task before it ranks them.
    """
    c = F.col
    row = lambda report, key, n: [F.lit(report).alias("report"), c(key).alias("key"), n.cast("bigint").alias("n")]
    board = lambda report, kept, key="key": totals.where(kept).select(*row(report, key, c("clicks")))
    second = F.coalesce(*[F.when(c("grouping") == name, F.lit(b)) for name, (_, b) in PAIRS.items()])
    known = dims.select(c("kind").alias("second"), c("key").alias("other"))
    pairs = totals.where(c("grouping").isin([*PAIRS])).withColumn("second", second).join(known, ["second", "other"], "left_semi")
    pair = lambda report, name, entity: pairs.where((c("grouping") == name) & (c("entity") == entity)).select(
        *row(report, "other", c("clicks")))
    rows = [board("links_performance", (c("grouping") == "link") & (c("first") == links.DEFAULT_LINK_TYPE)),
            board("products_performance", (c("grouping") == "product") & c("known")),
            board("retailers_performance", (c("grouping") == "retailer") & c("known")),
            pair("campaign_link_performance", "campaign links", campaigns.DEFAULT_CAMPAIGN),
            pair("retailer_product_performance", "retailer products", products.DEFAULT_RETAILER),
            totals.where((c("grouping") == "page visits") & c("known")).select(*row("pages_performance", "key", c("visits"))),
            dims.where("kind = 'page'").select(*row("pages_performance", "key", F.lit(0)))]
    ranked = rows[0]
    for more in rows[1:]:
        ranked = ranked.unionByName(more)
    order = Window.partitionBy("report").orderBy(c("n").desc(), "key")
    return ranked.groupBy("report", "key").agg(F.sum("n").alias("n")).withColumn("place", F.row_number().over(order)).where(
        c("place") <= size).select("report", c("key").cast("string").alias("label"), F.lit(None).cast("date").alias("date"),
                                   c("n").cast("double").alias("value"))


def all_reports(spark, source, start_date=overview.DEFAULT_START, end_date=overview.DEFAULT_END) -> DataFrame:
    """Every dashboard report of a star as rows ``(report, label, date, value)``, each fact being read once.

    ``label`` is a series' name, a category or a leaderboard row's key. Entities are
    the reports' defaults; the window applies to the reports that require one.
    """
    star = Star.of(spark, source)
    dims = members(star)
    days = star.dimdate.select("datekey", "fulldate", "datetime")
    named = dims.where(F.col("entity").isin([*CHOSEN.values()])).select("kind", "entity", "key").collect()
    chosen = {kind: [row["key"] for row in named if (row["kind"], row["entity"]) == (kind, entity)] for kind, entity in CHOSEN.items()}
    totals = fact_totals(star, chosen).join(dims, ["kind", "key"], "left").join(days, "datekey", "left")
    totals = write_shared(totals, spark, "fact-totals")
    sums = summed_reports(spark, labelled_totals(totals), report_shares(start_date, end_date))
    return sums.unionByName(leaderboards(totals, dims))


def serving_star_reports(spark, source, output: str | None = None) -> DataFrame:
    """Store the current facts partitioned by day and answer every dashboard report from the stored tables."""
    return all_reports(spark, build_current_star(spark, source, output or scratch_path(spark, "serving")))


def _stated(module, names: str, label: str = "NULL", date: str = "NULL", value: str = "value") -> list[str]:
    return [f"SELECT '{n}' AS report, {label}::VARCHAR AS label, {date}::DATE AS date, {value}::DOUBLE AS value "
            f"FROM ({getattr(module, n.upper() + '_SQL')})" for n in names.split()]


SERVING_STAR_REPORTS_SQL = " UNION ALL ".join(
    _stated(overview, "overview_total_clicks overview_total_atc_clicks overview_total_page_visits overview_page_ctr overview_total_link_value")
    + _stated(overview, "overview_click_trends overview_click_trends_by_type", "name", "date")
    + _stated(overview, "overview_link_type_performance overview_geo_hotspots overview_geo_hotspots_state", "category")
    + _stated(campaigns, "campaign_total_clicks campaign_total_atc_clicks campaign_total_page_visits campaign_page_ctr campaign_total_link_value")
    + _stated(campaigns, "campaign_click_trends", date="date") + _stated(campaigns, "campaign_utm_performance", "category")
    + _stated(campaigns, "campaign_link_performance", "linkkey", value="total_clicks")
    + _stated(links, "links_total_clicks links_total_atc_clicks links_conversion_rate link_clicks")
    + _stated(links, "links_click_trends", "name", "date") + _stated(links, "link_click_trends", date="date")
    + _stated(links, "links_performance", "linkkey", value="total_clicks")
    + _stated(pages, "page_visits page_clicks page_ctr") + _stated(pages, "page_visit_trends page_click_trends", date="date")
    + _stated(pages, "pages_performance", "pagekey", value="visits")
    + _stated(audience, "audience_country audience_state audience_device audience_browser audience_time_of_day audience_day_of_week", "category")
    + _stated(products, "product_clicks product_atc_clicks retailer_clicks retailer_atc_clicks")
    + _stated(products, "product_click_trends retailer_click_trends", date="date")
    + _stated(products, "products_performance retailer_product_performance", "productkey", value="clicks")
    + _stated(products, "retailers_performance", "retailerkey", value="clicks"))
