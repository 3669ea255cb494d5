"""Each job with expected-result SQL returns the same rows as the SQL, on the sample and odd tables."""

import pytest

from hexledger import jobs
from hexledger.sql import available, expected_sql
from tests.compare import same_rows
from tests.conftest import duck

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sample_dir", "odd_dir"])
def test_job_matches_expected_sql(spark, request, name, which):
    location = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, location)
    got = [tuple(r) for r in df.collect()]
    con = duck(location)
    rel = con.sql(expected_sql(name))
    assert list(rel.columns) == df.columns
    want = rel.fetchall()
    diffs = same_rows(got, want)
    assert not diffs, diffs
