import datetime as dt

from farebook.plans.purchases import purchases
from farebook.plans.report import purchase_report
from farebook.operators.customers import customer_dim

# Expected purchases of the golden tickets:
# customer, booking, date, destination, month, channel, approved, cancelled, label
EXPECTED = """\
1,A1,2024-01-10,Rio,01/2024,WEB,2,0,Primeira Compra(Única)
2,B1,2023-12-31,Rio,12/2023,WEB,1,0,Primeira Compra
2,B2,2024-01-01,Não Informado,01/2024,APP,1,0,Recompra
2,B3,2024-02-01,Recife,02/2024,WEB,1,-1,Compra Cancelada
3,C1,2024-01-05,Rio,01/2024,WEB,0,-1,Primeira Compra(Cancelada)
3,C2,2024-02-05,Rio,02/2024,WEB,1,0,Compra Única(Recompra)
3,C3,2024-03-05,Rio,03/2024,WEB,0,-1,Compra Cancelada(Recompra)
4,D1,2024-01-06,Rio,01/2024,WEB,0,-1,Primeira Compra(Cancelada)
4,D2,2024-02-06,Rio,02/2024,WEB,1,0,Recompra
4,D3,2024-03-06,Rio,03/2024,WEB,1,0,Recompra
5,E1,2024-01-07,Rio,01/2024,WEB,1,0,
5,E1,2024-01-07,Recife,01/2024,WEB,0,-1,Sem Compra
6,F1,2024-01-08,Rio,01/2024,WEB,0,0,
7,G1,2024-01-09,Rio,01/2024,WEB,2,0,Primeira Compra(Única)
7,G1,2024-01-11,Rio,01/2024,WEB,0,0,Primeira Compra(Cancelada)
8,H2,2024-01-12,Rio,01/2024,WEB,1,0,Primeira Compra
8,H1,2024-01-12,Rio,01/2024,WEB,1,0,Recompra
9,I1,2024-01-13,Rio,01/2024,,,,Primeira Compra(Cancelada)
10,,2024-01-14,Rio,01/2024,WEB,0,0,
10,J2,2024-02-14,Rio,02/2024,WEB,1,0,Recompra
0,K1,2024-01-15,Rio,01/2024,WEB,1,0,Primeira Compra(Única)
,L1,2024-01-16,Rio,01/2024,WEB,,,
11,M1,,Rio,,WEB,1,0,Primeira Compra
11,M2,2024-01-17,Rio,01/2024,WEB,1,0,Recompra
"""


def _parse(line):
    p = line.split(",")
    conv = [
        lambda v: int(v),
        str,
        dt.date.fromisoformat,
        str,
        str,
        str,
        int,
        int,
        str,
    ]
    return tuple(None if v == "" else f(v) for v, f in zip(p, conv))


def _key(r):
    return tuple((v is None, str(v)) for v in r)


def test_golden_purchases(golden_sales):
    got = sorted((tuple(r) for r in purchases(golden_sales).collect()), key=_key)
    want = sorted((_parse(l) for l in EXPECTED.strip().splitlines()), key=_key)
    assert got == want


def test_golden_report(golden_sales, golden_customers):
    rep = purchase_report(purchases(golden_sales), customer_dim(golden_customers), 2024).collect()
    assert len(rep) == 22
    refs = {r.booking_ref for r in rep}
    assert "B1" not in refs and "M1" not in refs
    bands = {r.booking_ref: r.age_band for r in rep}
    assert bands["M2"] is None and bands["L1"] is None and bands["A1"] == "1-17"


def test_golden_customer_dim(golden_customers):
    dim = {r.customer_id: r for r in customer_dim(golden_customers).collect()}
    expected = {0: "1-17", 1: "1-17", 2: "18-29", 3: "18-29", 4: "30-39", 5: "30-39", 6: "40-49",
                7: "40-49", 8: "50-60", 9: "50-60", 10: "+60", 12: "Não Classificado"}
    assert {k: v.age_band for k, v in dim.items()} == expected
    assert dim[12].age == "Não Informado" and dim[9].age == "60"


def test_ticket_totals_from_legs_equal_allocation(spark, golden_sales):
    from farebook.operators.tickets import allocate_ticket_counts, customer_ticket_totals, customer_ticket_totals_from_legs
    from farebook.sources.tables import read_table
    from tests.conftest import data_dir

    for sales in (golden_sales, read_table(spark, data_dir("odd"), "tickets")):
        a = sorted(map(tuple, customer_ticket_totals(allocate_ticket_counts(sales)).collect()), key=repr)
        b = sorted(map(tuple, customer_ticket_totals_from_legs(sales).collect()), key=repr)
        assert a == b


def test_filled_rows_audit_the_fills(golden_sales, golden_customers):
    from farebook.operators.customers import filled_rows
    from farebook.operators.tickets import fill_destination

    assert [r.sale_id for r in filled_rows(fill_destination(golden_sales), "destination").collect()] == [4]
    assert [r.customer_id for r in filled_rows(customer_dim(golden_customers), "age").collect()] == [12]
