"""Every Spark job with a DuckDB statement of its result returns exactly that result."""

import pytest

from plantpulse.plans import alert_reports, curated_reports, streams, telemetry
from plantpulse.plans.oracles import statements
from tests.conftest import folder
from tests.results import diff, duck_connection, duck_rows, same, spark_rows

JOBS = {}
for module in (telemetry, curated_reports, alert_reports, streams):
    JOBS.update({name: getattr(module, name) for name in dir(module) if not name.startswith("_")})


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_statement(spark, name, data):
    path = folder(data)
    got = spark_rows(JOBS[name](spark, path))
    want = duck_rows(duck_connection(path), statements()[name])
    assert same(got, want), diff(got, want)
