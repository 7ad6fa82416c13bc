"""Reference SQL (DuckDB dialect) stating what some products return.

A product with a statement has a ``<product>.sql`` file beside its plan module in
this folder; the tables are the raw extracts registered as views under their own
names. Tests run both and compare the results as multisets.
"""

from __future__ import annotations

from importlib import resources

ORACLE_SQL: dict[str, str] = {
    path.name[:-4]: path.read_text(encoding="utf-8")
    for path in resources.files("deskcrm.plans").iterdir()
    if path.name.endswith(".sql")
}
