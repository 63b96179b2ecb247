"""Combinations of labels that many clicks share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.measures import n_rows
from clickstar.plans.oracle_sql import WITH_CURRENT
from clickstar.session import write_shared
from clickstar.star import Star

DIMENSION_LABELS = {"link_type_name": ("dimlink", "linkkey"), "country_name": ("dimlocation", "locationkey"),
                    "device_type": ("dimdevice", "devicekey")}
TAGS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"]
COLUMNS = [*DIMENSION_LABELS, *TAGS]


def labelled_clicks(star: Star) -> DataFrame:
    """Current clicks as the eight label columns; '' in a tag counts as no label."""
    clicks = star.clicks.select(*[key for _, key in DIMENSION_LABELS.values()], *TAGS)
    for label, (dimension, key) in DIMENSION_LABELS.items():
        clicks = clicks.join(star.table(dimension).select(key, label), key, "left")
    return clicks.select(*DIMENSION_LABELS, *[F.nullif(F.col(t), F.lit("")).alias(t) for t in TAGS])


def frequent_click_profiles(spark, source, min_percent: float = 1.0) -> DataFrame:
    """Combinations of two or more labels that at least ``min_percent`` percent of the clicks bear, with their lift.

    Lift is how much more often the labels come together than if they were
    independent. Clicks with the same labels are counted together first. A label
    that is rare by itself is in no frequent combination, so it is dropped before the
    combinations are counted; a column can hold 100 / ``min_percent`` others at most.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    clicks = write_shared(labelled_clicks(Star.of(spark, source)).groupBy(*COLUMNS).agg(n_rows().alias("clicks")), spark, "click-labels")
    n = clicks.agg(F.sum("clicks")).first()[0] or 0
    total, often = F.sum("clicks").alias("clicks"), F.col("clicks") * 100.0 >= min_percent * n
    single = clicks.select("clicks", F.posexplode(F.array(*COLUMNS)).alias("place", "label")).where("label IS NOT NULL")
    shares = [{} for _ in COLUMNS]
    for place, label, count in single.groupBy("place", "label").agg(total).where(often).collect():
        shares[place][label] = count / n
    known = clicks.select("clicks", *[F.when(F.col(c).isin(list(shares[i])), F.col(c)).alias(c) for i, c in enumerate(COLUMNS)])
    known = known.groupBy(*COLUMNS).agg(total)
    # A combination of columns is a number with a bit for each; a click has those whose columns all hold a label.
    held = sum((F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(COLUMNS)), F.lit(0))
    several = F.array(*[F.lit(m) for m in range(2 ** len(COLUMNS)) if m.bit_count() > 1])
    sets = known.withColumn("held", held).select("*", F.explode(F.filter(several, lambda m: m.bitwiseAND(F.col("held")) == m)).alias("columns"))
    found = sets.select("clicks", *[F.when(F.col("columns").bitwiseAND(F.lit(1 << i)) != 0, F.col(c)).alias(c) for i, c in enumerate(COLUMNS)]
                        ).groupBy(*COLUMNS).agg(total).where(often)
    chance = F.lit(1.0)
    for c, share in zip(COLUMNS, shares):
        if share:
            of_label = F.element_at(F.create_map(*[F.lit(x) for pair in sorted(share.items()) for x in pair]), F.col(c))
            chance = chance * F.coalesce(of_label, F.lit(1.0))
    return found.select(*COLUMNS, "clicks", (F.col("clicks") / F.lit(n) / chance).alias("lift"))


_SUBSETS = [[c for i, c in enumerate(COLUMNS) if n >> i & 1] for n in range(2 ** len(COLUMNS)) if n.bit_count() > 1]
_ALONE = {c: f"(SELECT {c}, count(*) AS n_{c} FROM l WHERE {c} IS NOT NULL GROUP BY 1)" for c in COLUMNS}
FREQUENT_CLICK_PROFILES_SQL = WITH_CURRENT + ", l AS (SELECT link_type_name, country_name, device_type, " + ", ".join(
    f"nullif({t}, '') AS {t}" for t in TAGS) + """ FROM c LEFT JOIN dimlink USING (linkkey) LEFT JOIN dimlocation USING (locationkey)
  LEFT JOIN dimdevice USING (devicekey)), n AS (SELECT count(*)::DOUBLE AS n FROM l),
g AS (SELECT """ + ", ".join(COLUMNS) + ", count(*) AS clicks FROM l GROUP BY GROUPING SETS (" + ", ".join(
    f"({', '.join(s)})" for s in _SUBSETS) + ") HAVING " + " AND ".join(f"(grouping({c}) = 1 OR {c} IS NOT NULL)" for c in COLUMNS) + """)
SELECT g.*, clicks / n / (""" + " * ".join(f"coalesce(n_{c} / n, 1)" for c in COLUMNS) + ") AS lift FROM g CROSS JOIN n" + "".join(
    f" LEFT JOIN {_ALONE[c]} USING ({c})" for c in COLUMNS) + " WHERE clicks * 100.0 >= n"
