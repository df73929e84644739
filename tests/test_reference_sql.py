"""Every query with reference SQL returns the same rows as that SQL.

The SQL states each result from its definition (brute-force joins, recursive
walks), independently of the Spark plan.  Both run over the same stored
tables: the small scale and the copy with nulls, repeats and repeated keys.
"""

from __future__ import annotations

import pytest

from playsync.plans import jobs
from playsync.reference_sql import reference_sql
from tests.conftest import data_root, duck_views, rows_of

SQL = reference_sql()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, folder):
    root = data_root() / folder
    if not root.exists():
        pytest.skip(f"{root} is absent")
    got = getattr(jobs, name)(spark, str(root))
    expected = duck_views(root).sql(SQL[name])
    assert [c.lower() for c in got.columns] == [c.lower() for c in expected.columns]
    assert rows_of(got.collect()) == rows_of(expected.fetchall())
