"""Each job with a reference statement returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import duckdb
import pytest

from ledgerline.plans.catalog import JOBS
from ledgerline.plans.reference_sql import reference_sql, reference_sql_names
from tests.helpers import same_rows

TABLES = ("order_lines", "landing_csv", "workbook_files")
# The batch-by-batch load runs one Spark run per delivery; its own tests use small batches.
SLOW = {"warehouse_incremental_load"}


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return _duck(sf001)


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in SLOW])
def test_job_matches_reference(spark, sf001, duck, name):
    result = JOBS[name](spark, sf001)
    expected = duck.execute(reference_sql(name))
    columns = [d[0] for d in expected.description]
    rows = expected.fetchall()
    assert result.columns == columns
    assert same_rows([tuple(r) for r in result.collect()], rows)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    folder = data_root / "odd"
    if not (folder / "order_lines.parquet").exists():
        pytest.skip("no odd tables next to the scale folders")
    return str(folder)


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in SLOW])
def test_job_matches_reference_on_odd_rows(spark, odd_dir, name):
    """The same check on tables with nulls, repeated rows and repeated keys."""
    result = JOBS[name](spark, odd_dir)
    expected = _duck(odd_dir).execute(reference_sql(name))
    assert same_rows([tuple(r) for r in result.collect()], expected.fetchall())
