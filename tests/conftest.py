import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from farebook.schema import CUSTOMER_SCHEMA, TICKET_SCHEMA


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="farebook-tests-")
    b = (
        SparkSession.builder.master("local[4]")
        .appName("farebook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    s = b.getOrCreate()
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    s.sparkContext.setCheckpointDir(s.conf.get("spark.checkpoint.dir"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


# Golden tickets: 27 movements covering every label rule and the NULL-key edge cases.
# The rows are invented for the tests.
GOLDEN_SALES_CSV = """\
1,1,A1,2024-01-10,01/2024,Rio,WEB,SALE_APPROVED
2,1,A1,2024-01-10,01/2024,Rio,WEB,SALE_APPROVED
3,2,B1,2023-12-31,12/2023,Rio,WEB,SALE_APPROVED
4,2,B2,2024-01-01,01/2024,,APP,SALE_APPROVED
5,2,B3,2024-02-01,02/2024,Recife,WEB,SALE_APPROVED
6,2,B3,2024-02-01,02/2024,Recife,WEB,SALE_CANCELED
7,3,C1,2024-01-05,01/2024,Rio,WEB,SALE_CANCELED
8,3,C2,2024-02-05,02/2024,Rio,WEB,SALE_APPROVED
9,3,C3,2024-03-05,03/2024,Rio,WEB,SALE_CANCELED
10,4,D1,2024-01-06,01/2024,Rio,WEB,SALE_CANCELED
11,4,D2,2024-02-06,02/2024,Rio,WEB,SALE_APPROVED
12,4,D3,2024-03-06,03/2024,Rio,WEB,SALE_APPROVED
13,5,E1,2024-01-07,01/2024,Rio,WEB,SALE_APPROVED
14,5,E1,2024-01-07,01/2024,Recife,WEB,SALE_CANCELED
15,6,F1,2024-01-08,01/2024,Rio,WEB,SALE_PENDING
16,7,G1,2024-01-09,01/2024,Rio,WEB,SALE_APPROVED
17,7,G1,2024-01-11,01/2024,Rio,WEB,SALE_APPROVED
18,8,H2,2024-01-12,01/2024,Rio,WEB,SALE_APPROVED
19,8,H1,2024-01-12,01/2024,Rio,WEB,SALE_APPROVED
20,9,I1,2024-01-13,01/2024,Rio,,SALE_APPROVED
21,10,,2024-01-14,01/2024,Rio,WEB,SALE_APPROVED
22,10,,2024-01-14,01/2024,Rio,WEB,SALE_CANCELED
23,10,J2,2024-02-14,02/2024,Rio,WEB,SALE_APPROVED
24,0,K1,2024-01-15,01/2024,Rio,WEB,SALE_APPROVED
25,,L1,2024-01-16,01/2024,Rio,WEB,SALE_APPROVED
26,11,M1,,,Rio,WEB,SALE_APPROVED
27,11,M2,2024-01-17,01/2024,Rio,WEB,SALE_APPROVED
"""

# Golden customers (invented): one per age boundary, one missing age.
GOLDEN_CUSTOMERS_CSV = """\
0,2023-01-01,01/2023,0
1,2023-01-02,01/2023,17
2,2023-01-03,01/2023,18
3,2023-01-04,01/2023,29
4,2023-01-05,01/2023,30
5,2023-01-06,01/2023,39
6,2023-01-07,01/2023,40
7,2023-01-08,01/2023,49
8,2023-01-09,01/2023,50
9,2023-01-10,01/2023,60
10,2023-01-11,01/2023,61
12,2023-01-12,01/2023,
"""


def _value(text, field):
    if text == "":
        return None
    name = field.dataType.typeName()
    if name in ("long", "integer"):
        return int(text)
    if name == "date":
        return dt.date.fromisoformat(text)
    return text


def rows_of(csv_text, schema):
    out = []
    for line in csv_text.strip().splitlines():
        parts = line.split(",")
        out.append(tuple(_value(p, f) for p, f in zip(parts, schema.fields)))
    return out


@pytest.fixture(scope="session")
def golden_sales(spark):
    return spark.createDataFrame(rows_of(GOLDEN_SALES_CSV, TICKET_SCHEMA), TICKET_SCHEMA)


@pytest.fixture(scope="session")
def golden_customers(spark):
    return spark.createDataFrame(rows_of(GOLDEN_CUSTOMERS_CSV, CUSTOMER_SCHEMA), CUSTOMER_SCHEMA)
