"""Every batch job returns exactly what its reference SQL returns in DuckDB.

Runs on the small copy of the tables that holds nulls, repeated rows and
repeated keys, and on the smallest scale folder.
"""

from __future__ import annotations

import os

import pytest

from table_compare import bag, duck
from tickstream.plans import batch
from tickstream.plans.batch_sql import BATCH_SQL

FOLDERS = ("odd", "sf0.001")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(BATCH_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    result = getattr(batch, name)(spark, data_dir)
    cur = duck(data_dir).execute(BATCH_SQL[name])
    assert result.columns == [c[0] for c in cur.description]
    got = bag(result.collect())
    want = bag(cur.fetchall())
    assert sum(got.values()) == sum(want.values())
    assert got - want == {} and want - got == {}
