"""Data-quality jobs checked against brute-force Python over small rows built here."""

import os

from clickstar.plans import quality
from clickstar.star import Star
from tests.edge_star import edge_star


def test_quarantine_on_edge_star(spark):
    star = edge_star(spark)
    got = {r.clickfactkey: list(r.problems) for r in quality.quarantine_unmatched_clicks(spark, star).collect()}
    # Click 6 has an unknown product and an uncalendared day; 7 a NULL day; 5 and 4 are clean.
    assert got[6] == ["datekey", "productkey"]
    assert got[7] == ["datekey"]
    assert 4 not in got and 1 not in got
    clean, quarantined = quality.split_unmatched_clicks(spark, star)
    assert clean.count() + quarantined.count() == 7
    assert clean.join(quarantined, "clickfactkey").count() == 0


def test_quarantine_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    star = Star.of(spark, folder)
    dims = {d: {r[0] for r in star.table(d).select(star.table(d).columns[0]).collect()}
            for _, d in quality.FOREIGN_KEYS["factlinkclicks"]}
    expected = {}
    for r in star.clicks.collect():
        bad = set()
        for col, dim in quality.FOREIGN_KEYS["factlinkclicks"]:
            v = r[col]
            if (v is None and col == "datekey") or (v is not None and v not in dims[dim]):
                bad.add(col)
        if bad:
            expected[r.clickfactkey] = sorted(bad)
    got = {r.clickfactkey: list(r.problems) for r in quality.quarantine_unmatched_clicks(spark, folder).collect()}
    assert got == expected


def test_label_variants_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    star = Star.of(spark, folder)
    expected = {}
    for table, col in quality.LABEL_COLUMNS:
        groups = {}
        for (v,) in star.table(table).select(col).distinct().collect():
            if v is not None:
                groups.setdefault(v.strip(" ").lower(), set()).add(v)
        for folded, raw in groups.items():
            if len(raw) >= 2:
                expected[(f"{table}.{col}", folded)] = sorted(raw)
    got = {(r.column_name, r.folded): list(r.variants) for r in quality.label_variants(spark, folder).collect()}
    assert got == expected and got


def test_duplicate_profile_on_edge_star(spark):
    rows = {r.fact_table: r for r in quality.duplicate_deliveries(spark, edge_star(spark)).collect()}
    c = rows["factlinkclicks"]
    assert (c.deliveries, c.distinct_keys, c.redelivered_keys, c.exact_copies, c.corrected_keys) == (9, 7, 2, 1, 1)
    v = rows["factpagevisits"]
    assert (v.deliveries, v.distinct_keys, v.redelivered_keys, v.exact_copies, v.corrected_keys) == (5, 4, 1, 0, 0)


def test_natural_keys_and_gaps_on_edge_star(spark):
    star = edge_star(spark)
    got = {(r.dimension, r.natural_key): list(r.keys) for r in quality.natural_key_versions(spark, star).collect()}
    assert got == {("dimcampaign", "C1"): [1, 3], ("dimretailer", "Acme"): [1, 2]}
    gaps = [tuple(r) for r in quality.calendar_gaps(spark, star).collect()]
    assert gaps == [(20240110, 1, 1)]
    orphans = {(r.fact_table, r.key_column): (r.null_keys, r.orphan_keys, r.orphan_values)
               for r in quality.orphan_fact_keys(spark, star).collect()}
    assert len(orphans) == 11
    assert orphans[("factlinkclicks", "productkey")] == (1, 1, 1)
    assert orphans[("factlinkclicks", "datekey")] == (1, 1, 1)
    assert orphans[("factpagevisits", "pagekey")] == (0, 0, 0)


def test_late_arrival_uses_utc_load_day(spark):
    star = edge_star(spark)
    got = {(r.fact_table, r.lag_days): r.deliveries for r in quality.late_arrival_profile(spark, star).collect()}
    # Loaded 2024-02-01 UTC; click day 2024-01-06 is 26 days earlier.
    assert got[("factlinkclicks", 26)] == 3
    assert got[("factlinkclicks", None)] == 1
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        again = {(r.fact_table, r.lag_days): r.deliveries for r in quality.late_arrival_profile(spark, star).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert again == got


def test_write_quarantine_tables(spark, scratch):
    star = edge_star(spark)
    quality.quarantine_unmatched_clicks(spark, star, os.path.join(scratch, "out"))
    clean = spark.read.parquet(os.path.join(scratch, "out", "clean"))
    side = spark.read.parquet(os.path.join(scratch, "out", "quarantined"))
    assert clean.count() + side.count() == 7
    assert {r.clickfactkey for r in side.collect()} == {6, 7}
    assert "problems" in side.columns and "problems" not in clean.columns
