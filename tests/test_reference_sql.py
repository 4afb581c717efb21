"""Each query against its reference SQL on the sf0.01 tables.

Reports take a fixed report date so their windows hold data, silver queries a
fixed processing time, and the abandonment reports a lower minimum count so
their groups are not empty at this scale.
"""

from __future__ import annotations

import inspect

import pytest

from memberlens import queries
from memberlens.plans import gold_sql, insights_sql, quality_sql, reports_sql, silver_sql

from compare import assert_same

AS_OF = "2024-12-31"
PROCESSED_AT = "2025-01-01 00:00:00"

SQL = {
    name[: -len("_SQL")].lower(): getattr(module, name)
    for module in (silver_sql, gold_sql, reports_sql, quality_sql, insights_sql)
    for name in dir(module)
    if name.endswith("_SQL") and isinstance(getattr(module, name), str)
}
NAMES = sorted(n for n in SQL if hasattr(queries, n))
SMALL_GROUPS = {"abandonment_to_call", "abandonment_hotspots"}


def test_every_reference_sql_has_a_query():
    assert set(SQL) == set(NAMES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    fn = getattr(queries, name)
    params = inspect.signature(fn).parameters
    kwargs = {}
    sql = SQL[name].replace("__AS_OF__", f"DATE '{AS_OF}'")
    sql = sql.replace("__PROCESSED_AT__", f"TIMESTAMPTZ '{PROCESSED_AT}+00'")
    if "as_of" in params:
        kwargs["as_of"] = AS_OF
    if "processed_at" in params:
        kwargs["processed_at"] = PROCESSED_AT
    if name in SMALL_GROUPS:
        # Pairs within two hours are rare at this scale: look back a year and keep pairs seen twice.
        kwargs.update(min_count=2, lookback_days=365)
        sql = sql.replace("HAVING count(*) >= 10", "HAVING count(*) >= 2")
    sql = sql.replace("__LOOKBACK__", str(kwargs.get("lookback_days", 30)))
    # Headlines are free text; the SQL states the figures behind them.
    rows = assert_same(fn(spark, root, **kwargs).drop("headline"), root, sql)
    # The odd copy is small and may leave a window or a member empty; the main tables may not.
    assert rows > 0 or folder == "odd"
