"""Every job with an expected-result SQL file returns exactly the rows of that SQL."""

import pytest

from marketlens.plans import sql
from marketlens.plans.catalog import JOBS
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

NAMES = [n for n in sql.available() if n in JOBS]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, name, folder):
    d = data_dir(folder)
    df = JOBS[name](spark, d)
    assert_same_rows(df, duck(d), sql.load(name))
