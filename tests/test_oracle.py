"""Every report with stated SQL returns the same rows as that SQL, on regular and on odd tables."""

import os

import pytest

from tests.oracle import duck, rows, stated_reports

REPORTS = stated_reports()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, duck(folder)


def test_every_family_states_sql():
    assert len(REPORTS) >= 60


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, dataset, name):
    folder, con = dataset
    fn, sql = REPORTS[name]
    got = rows(fn(spark, folder).collect())
    want = rows(con.execute(sql).fetchall())
    assert got == want, f"{name}: {len(got)} vs {len(want)} rows"
