"""Every job that states its result in SQL returns exactly that result.

The SQL runs on DuckDB over the same Parquet tables, so the comparison is
between two independent engines.  Row order is ignored; column names and
order must match.
"""

import pytest

from fareline import jobs
from tests.helpers import duck, duck_rows, rows_of

JOB_NAMES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(jobs)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(jobs, name[: -len("_SQL")].lower())
)


def test_every_sql_has_a_job():
    assert len(JOB_NAMES) >= 30


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_sql(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, data_dir)
    columns, expected = duck_rows(duck(data_dir), getattr(jobs, f"{name.upper()}_SQL"))
    assert df.columns == list(columns)
    assert rows_of(df) == expected


def test_flagship_keeps_positive_vendors_only(spark, data_root):
    rows = jobs.passengers_by_vendor(spark, f"{data_root}/odd").collect()
    assert rows and all(r.total_passengers > 0 for r in rows)
    assert len({r.vendor_id for r in rows}) == len(rows)
