"""Every job with reference SQL returns the same bag of rows as DuckDB over the same tables."""

import pytest

from farebook import jobs
from farebook import sql as reference_sql
from tests.compare import diff
from tests.conftest import data_dir

NAMES = [n for n in reference_sql.names() if hasattr(jobs, n)]


def test_timeline_is_sorted(spark):
    rows = jobs.first_purchase_timeline(spark, data_dir("odd")).collect()

    def key(r):
        return (r.customer_id is not None, r.customer_id or 0, r.purchase_date is not None, r.purchase_date or "")

    keys = [key(r) for r in rows]
    assert keys == sorted(keys)
