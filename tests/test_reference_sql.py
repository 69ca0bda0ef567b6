"""Every query that plain SQL can state is compared with that SQL, run by DuckDB."""

import os

import pytest

from sponsorpulse.plans import queries, reference_sql
from sponsorpulse.streaming import jobs as streams
from tests.compare import assert_same

DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", reference_sql.available())
def test_query_matches_reference_sql(spark, data_root, dataset, name):
    folder = os.path.join(data_root, dataset)
    if not os.path.exists(folder):
        pytest.skip(f"{dataset} not present")
    query = getattr(queries, name, None) or getattr(streams, name)
    assert_same(query(spark, folder), reference_sql.statement(name), folder)
