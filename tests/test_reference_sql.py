"""Every job with reference SQL returns exactly what its SQL returns, on two data sets."""

import pytest

from marketlens.plans import jobs, reference_sql
from tests.compare import diff, duck, duck_rows, spark_rows

NAMES = sorted(reference_sql.ALL)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, data_set, name):
    folder = f"{data_root}/{data_set}"
    expected = duck_rows(duck(folder), reference_sql.ALL[name])
    got = spark_rows(getattr(jobs, name)(spark, folder))
    assert got == expected, diff(got, expected)


def test_every_reference_sql_has_a_job():
    for name in NAMES:
        assert callable(getattr(jobs, name))
