"""Every job with a reference formulation returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import odd_dir
from wattaudit.operators.reference_sql import reference_sql, reference_sql_names
from wattaudit.plans import jobs

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf01, name):
    assert_same(getattr(jobs, name)(spark, sf01), sf01, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, name):
    folder = odd_dir()
    if folder is None:
        pytest.skip("no odd tables")
    assert_same(getattr(jobs, name)(spark, folder), folder, reference_sql(name))
