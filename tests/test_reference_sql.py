"""Every job with reference SQL returns what DuckDB returns for that SQL."""

import pytest

from pricemart import jobs
from pricemart import sql as refsql
from tests.conftest import folder as folder_path
from tests.helpers import duck, duck_rows, norm


def _local_tz_rows(df):
    """Rows with instants as UTC wall times (collect would give local times)."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.expr(f"timestampadd(MICROSECOND, unix_micros(`{f.name}`), TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", refsql.names())
def test_job_matches_reference_sql(spark, name, folder):
    path = folder_path(folder)
    df = getattr(jobs, name)(spark, path)
    cols, expected = duck_rows(duck(path), refsql.statement(name))
    assert df.columns == cols
    assert _local_tz_rows(df) == expected
