"""Each product with a reference SQL statement equals it, as a multiset of rows."""

from __future__ import annotations

import pytest
from support import RAW_TABLES, as_multiset, data_dir, duckdb_rows

from deskcrm import products
from deskcrm.plans.oracle import ORACLE_SQL


# sf0.01 is a regular sample; odd holds NULLs, repeated rows and repeated keys.
SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_product_matches_reference_sql(spark, name, scale):
    src = data_dir(scale)
    df = getattr(products, name)(spark, src)
    cols, expected = duckdb_rows(src, ORACLE_SQL[name], RAW_TABLES)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = as_multiset(df.collect())
    want = as_multiset(expected)
    assert sum(got.values()) == sum(want.values())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
