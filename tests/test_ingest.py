"""Landed-file parsing checked against a plain Python parser, on real and made-up lines."""

import csv
import datetime as dt
import io
import re
import tempfile

from pyspark.sql import types as T
from farebook.schema import CUSTOMERS_CSV_HEADER, SALES_CSV_HEADER
from farebook.sources.landed import ingest_manifest, parse_customer_lines, parse_sales_lines, good_rows, bad_lines
from farebook.sources.landed import CUSTOMERS_TYPES, SALES_TYPES
from farebook.sources.tables import read_table
from tests.conftest import data_dir

LINES_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_number", T.LongType()), T.StructField("line", T.StringType())]
)


def _split(text):
    """Plain-Python CSV split of one line: None for an unclosed quote."""
    if text.count('"') % 2 == 1:
        return None
    return next(csv.reader(io.StringIO(text), quotechar='"', doublequote=True, strict=False))


def _typed(value, kind):
    if value == "":
        return True, None
    if kind in ("bigint", "int"):
        bits = 63 if kind == "bigint" else 31
        if not re.fullmatch(r"-?[0-9]+", value):
            return False, None
        n = int(value)
        return (-(2**bits) <= n < 2**bits), n
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return False, None
        try:
            return True, dt.date.fromisoformat(value)
        except ValueError:
            return False, None
    return True, value


def brute_parse(lines, mark, header_map, types):
    files = {}
    for path, number, line in lines:
        if mark in path:
            files.setdefault(path, []).append((number, line))
    good, bad = [], set()
    for path, rows in files.items():
        rows.sort()
        clean = {n: re.sub("\r$", "", l).lstrip("﻿") if l.startswith("﻿") else re.sub("\r$", "", l) for n, l in rows}
        if 1 not in clean:
            continue
        header = _split(clean[1]) or []
        for n, text in clean.items():
            if n == 1 or text == "":
                continue
            fields = _split(text)
            if fields is None or len(fields) != len(header):
                bad.add((path, n))
                continue
            out, ok = {}, True
            for name, column in header_map.items():
                raw = fields[header.index(name)] if name in header else ""
                valid, value = _typed(raw, types[column])
                ok = ok and valid
                out[column] = value
            if not ok:
                bad.add((path, n))
                continue
            good.append(tuple(out[c] for c in types) + (path, n))
    return good, bad


def _compare(spark, lines_df, mark, header_map, types, parse):
    lines = [tuple(r) for r in lines_df.collect()]
    want_good, want_bad = brute_parse(lines, mark, header_map, types)
    parsed = parse(lines_df)
    got_good = [tuple(r) for r in good_rows(parsed, types).collect()]
    got_bad = {(r.file_path, r.line_number) for r in bad_lines(parsed).collect()}
    assert sorted(got_good, key=repr) == sorted(want_good, key=repr)
    assert got_bad == want_bad


def test_sales_files_match_python_parser(spark):
    for sf in ("sf0.001", "odd"):
        lines = read_table(spark, data_dir(sf), "landed_lines")
        _compare(spark, lines, "/compras/", SALES_CSV_HEADER, SALES_TYPES, parse_sales_lines)


def test_customer_files_match_python_parser(spark):
    for sf in ("sf0.001", "odd"):
        lines = read_table(spark, data_dir(sf), "landed_lines")
        _compare(spark, lines, "/clientes/", CUSTOMERS_CSV_HEADER, CUSTOMERS_TYPES, parse_customer_lines)


# Made-up landed lines: a reordered header, a byte-order mark, carriage returns, quoted commas
# and quotes, blank lines, and each kind of bad line.
ODD_LINES = [
    ("/in/compras/a.csv", 1, "﻿StatusVenda,VendaId,ClienteId,Localizador,DataCompra,MesAnoCompra,Destino,TipoCompra\r"),
    ("/in/compras/a.csv", 2, 'SALE_APPROVED,1,7,AB,2024-01-02,01/2024,"Rio, T1",WEB\r'),
    ("/in/compras/a.csv", 3, 'SALE_APPROVED,2,7,AB,2024-01-02,01/2024,"Say ""hi""",WEB'),
    ("/in/compras/a.csv", 4, ""),
    ("/in/compras/a.csv", 5, "SALE_APPROVED,3,7,AB,2024-02-30,02/2024,Rio,WEB"),
    ("/in/compras/a.csv", 6, "SALE_APPROVED,x4,7,AB,2024-01-02,01/2024,Rio,WEB"),
    ("/in/compras/a.csv", 7, 'SALE_APPROVED,5,7,AB,2024-01-02,01/2024,"Rio,WEB'),
    ("/in/compras/a.csv", 8, "SALE_APPROVED,6,7,AB,2024-01-02,01/2024,Rio"),
    ("/in/compras/a.csv", 9, "\r"),
    ("/in/compras/a.csv", 10, ",99999999999999999999,,,,,,"),
    ("/in/compras/b.csv", 1, "VendaId,ClienteId,Localizador,DataCompra,MesAnoCompra,Destino,TipoCompra,StatusVenda"),
    ("/in/clientes/c.csv", 1, "Idade,ClienteId,DataCadastro,MesAnoCadastro"),
    ("/in/clientes/c.csv", 2, "42,1,2020-01-01,01/2020"),
    ("/in/clientes/c.csv", 3, "42.5,2,2020-01-01,01/2020"),
    ("/in/clientes/c.csv", 4, " 37,3,2020-01-01,01/2020"),
    ("/in/clientes/c.csv", 5, ",4,,"),
    ("/in/other/d.txt", 1, "hello"),
]


def test_made_up_lines(spark):
    df = spark.createDataFrame(ODD_LINES, LINES_SCHEMA)
    _compare(spark, df, "/compras/", SALES_CSV_HEADER, SALES_TYPES, parse_sales_lines)
    _compare(spark, df, "/clientes/", CUSTOMERS_CSV_HEADER, CUSTOMERS_TYPES, parse_customer_lines)
    good = {r.sale_id: r for r in good_rows(parse_sales_lines(df), SALES_TYPES).collect()}
    assert good[1].destination == "Rio, T1" and good[2].destination == 'Say "hi"'
    assert good[1].sale_status == "SALE_APPROVED"
    reasons = {r.line_number: r.reason for r in bad_lines(parse_sales_lines(df)).collect()}
    assert reasons == {5: "bad_purchase_date", 6: "bad_sale_id", 7: "unclosed_quote", 8: "field_count", 10: "bad_sale_id"}
    manifest = {r.file_path: r for r in ingest_manifest(df).collect()}
    assert manifest["/in/compras/a.csv"].data_rows == 7
    assert manifest["/in/compras/b.csv"].data_rows == 0
    assert manifest["/in/other/d.txt"].file_kind == "other"


def test_files_on_disk_parse_like_their_lines(spark):
    import os

    from farebook.sources.csv_files import landed_lines_from_files

    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(root, "compras", "2024"))
    os.makedirs(os.path.join(root, "clientes"))
    files = {}
    for path, number, line in ODD_LINES:
        files.setdefault(path, []).append((number, line))
    written = {}
    for path, rows in files.items():
        if "/compras/" in path:
            target = os.path.join(root, "compras", "2024", os.path.basename(path))
        elif "/clientes/" in path:
            target = os.path.join(root, "clientes", os.path.basename(path))
        else:
            continue
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(line for _, line in sorted(rows)) + "\n")
        # A byte-order mark belongs to the file, not to its first line.
        written[target] = [line.removeprefix("\ufeff") for _, line in sorted(rows)]
    got = landed_lines_from_files(spark, root).collect()
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_path.replace("file://", "").replace("file:", ""), []).append((r.line_number, r.line))
    assert {k: [l for _, l in sorted(v)] for k, v in by_file.items()} == written
    parsed = good_rows(parse_sales_lines(spark.createDataFrame(got)), SALES_TYPES)
    assert sorted(r.sale_id for r in parsed.collect()) == [1, 2]


def test_a_file_split_over_tasks_keeps_its_line_numbers(spark):
    from farebook.sources.csv_files import landed_lines_from_files

    root = tempfile.mkdtemp(prefix="landing-")
    # Made-up lines of uneven length, one of them empty.
    lines = [f"{i}," + "x" * (i % 50) if i != 7 else "" for i in range(5000)]
    with open(f"{root}/big.csv", "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    open(f"{root}/empty.csv", "w").close()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = landed_lines_from_files(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in sorted(got, key=lambda r: r.line_number)] == lines
    assert sorted(r.line_number for r in got) == list(range(1, 5001))
