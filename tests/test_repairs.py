"""Repaired clicks keep all other values, and repairing them again finds nothing."""

import os

import pytest

from clickstar.plans import repairs
from clickstar.sources.current_table import read_table
from clickstar.star import Star


def test_repairing_again_changes_nothing(spark, data_dir, scratch):
    star, path = Star.from_parquet(spark, os.path.join(data_dir, "sf0.001")), os.path.join(scratch, "clicks")
    changes = {(r["clickfactkey"], r["column_name"]): r for r in repairs.repair_unmatched_clicks(spark, star, output=path).collect()}
    assert changes
    table = read_table(spark, path, "factlinkclicks")
    after = {r["clickfactkey"]: r for r in table.collect()}
    for old in star.clicks.collect():
        want = old.asDict() | {c: changes[old["clickfactkey"], c]["new_key"] for c in repairs.DIMENSIONS if (old["clickfactkey"], c) in changes}
        assert after.pop(old["clickfactkey"]).asDict() == want
    assert not after
    frames = {name: star.table(name) for name in repairs.DIMENSIONS.values()} | {"factlinkclicks": table}
    assert repairs.repair_unmatched_clicks(spark, Star.from_frames(spark, frames, current=True)).count() == 0


@pytest.mark.parametrize("percent", [50, 101, 0])
def test_limits_of_the_share(spark, data_dir, percent):
    with pytest.raises(ValueError):
        repairs.repair_unmatched_clicks(spark, os.path.join(data_dir, "sf0.001"), min_percent=percent)
