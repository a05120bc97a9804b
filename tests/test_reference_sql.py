"""Every job with reference SQL returns exactly the SQL's rows.

Checked on the sf0.01 tables and on the small odd tables (nulls, repeated
rows and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from postpulse.plans import reference_sql
from postpulse.registry import JOBS
from tests.compare import assert_same, duck, duck_rows, spark_rows
from tests.conftest import data_root

NAMES = sorted(reference_sql.all_sql())


_CONS = {}


def _con(base):
    if base not in _CONS:
        _CONS[base] = duck(base)
    return _CONS[base]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    df = JOBS[name](spark, base)
    expected = duck_rows(_con(base), reference_sql.sql_for(name))
    actual = spark_rows(df)
    assert len(expected) > 0 or name in ("trending_now", "latest_window_view"), f"{name}: empty reference"
    assert_same(actual, expected, f"{name} on {folder}")
