"""Every query with reference SQL returns exactly what DuckDB returns for that SQL."""

from pathlib import Path

import pytest

from presswork import jobs
from tests.compare import assert_same

SQL_DIR = Path(jobs.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, (SQL_DIR / f"{name}.sql").read_text(), data_dir)
