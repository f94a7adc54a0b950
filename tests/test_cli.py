"""The command-line runner writes a job's result."""

import os
import tempfile

from farebook.__main__ import main
from tests.conftest import data_dir


def test_cli_writes_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "statuses")
    main(["ticket_status_audit", data_dir("sf0.001"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert {r.sale_status for r in rows if r.recognised} == {"SALE_APPROVED", "SALE_CANCELED"}
