from pyspark.sql import functions as F

from farebook.sources.csv_files import landed_lines_from_files
from farebook.sources.landed import is_blank, parse_sales_lines

HEADER = "VendaId,ClienteId,Localizador,DataCompra,MesAnoCompra,Destino,TipoCompra,StatusVenda"


def test_quotes_and_line_ends(spark):
    # made-up lines: a field of many doubled quotes, and ids with stray carriage returns
    long_field = '"' + '""' * 50_000 + ',x"'
    lines = [HEADER, f"1,2,A,2024-01-01,01/2024,{long_field},WEB,SALE_APPROVED", '3,"2\r",A,2024-01-01,01/2024,Rio,WEB,SALE_APPROVED', "4,2,A,2024-01-01,01/2024,Rio,WEB,ok\r\r"]
    rows = [("/landing/compras/a.csv", i + 1, line) for i, line in enumerate(lines)]
    parsed = parse_sales_lines(spark.createDataFrame(rows, "file_path string, line_number long, line string"))
    got = {r.line_number: r for r in parsed.collect()}
    assert got[2].reason is None and got[2].destination == '"' * 50_000 + ",x"
    assert got[3].reason == "bad_customer_id"
    assert got[4].sale_status == "ok\r"
    assert spark.range(1).select(is_blank(F.lit("\r")), is_blank(F.lit("\r\r"))).first()[:] == (True, False)


def test_files_of_any_name_and_depth_are_read(spark, tmp_path):
    names = ["compras/a.csv", "compras/2024/01/B.CSV", "compras/2024/export", "clientes/c.txt"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("one\ntwo\n")
    got = landed_lines_from_files(spark, str(tmp_path)).collect()
    assert sorted((r.file_path.split(f"{tmp_path.name}/")[1], r.line_number, r.line) for r in got) == sorted(
        (name, number, line) for name in names for number, line in ((1, "one"), (2, "two"))
    )
