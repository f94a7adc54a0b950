from datetime import date, datetime

from farebook.operators import destinations
from farebook.operators.destinations import cleaned_tickets, destination_affinity, destination_dim
from farebook.schema import CLEAN_TICKETS_COLUMNS, FILL_VALUE


def test_spellings_meet_but_accents_and_control_characters_count(spark):
    # made-up spellings: decomposed and composed, outer white space, case, a stray control character
    composed, decomposed, framed = "S\u00e3o Paulo", "Sa\u0303o Paulo", "\u3000S\u00c3O PAULO\x85"
    names = [composed, decomposed, composed, framed, "Sao Paulo", "\x1fSao Paulo", "", " ", None, "n\u00e3o informado"]
    tickets = spark.createDataFrame([(name,) for name in names], "destination string")
    got = {r.destination: (r.main_destination, r.ticket_rows) for r in destination_dim(tickets).collect()}
    assert got == {
        composed: (composed, 2),
        decomposed: (composed, 1),
        framed: (composed, 1),
        "Sao Paulo": ("Sao Paulo", 1),
        "\x1fSao Paulo": ("\x1fSao Paulo", 1),
        "": ("", 1),
        " ": ("", 1),
        "N\u00e3o Informado": ("N\u00e3o Informado", 1),
        "n\u00e3o informado": ("N\u00e3o Informado", 1),
    }


def test_accounts_with_many_destinations_are_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(destinations, "PAIRED_AT_ONCE", 7)
    rows = [(customer, f"City {i:02}", "SALE_APPROVED") for customer in (1, 1, 2) for i in range(40) if customer == 1 or i < 3]
    rows += [(1, None, "SALE_APPROVED"), (None, "City 00", "SALE_APPROVED"), (3, "City 00", "SALE_CANCELED"), (3, "city 01 ", "SALE_APPROVED")]
    got = destination_affinity(spark.createDataFrame(rows, "customer_id long, destination string, sale_status string")).collect()
    assert len(got) == 40 * 39 // 2
    pair = next(r for r in got if (r.destination_a, r.destination_b) == ("City 00", "City 01"))
    assert tuple(pair)[2:] == (2, 3, 2, 2 * 3 / (2 * 3))


def test_cleaning_twice_changes_nothing(spark):
    """Made-up tickets with copies, stray white space and case."""
    moment, day = datetime(2024, 3, 2, 10), date(2024, 3, 1)
    rows = [
        (1, 7, " ab1c\u2003", day, "2024-03", "S\u00e3o Paulo", "web", "sale_approved ", moment),
        (1, 7, " ab1c\u2003", day, "2024-03", "S\u00e3o Paulo", "web", "sale_approved ", moment),
        (2, None, " \t", None, "2024-13", "SA\u0303O PAULO ", None, "", moment),
        (3, 8, "a b", day, "2024-03\n", "S\u00e3o Paulo", "APP", "X", moment),
        (None, 8, "a", day, None, None, "APP", "X", moment),
        (None, 9, "a", day, None, None, "APP", "X", moment),
    ]
    tickets = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in CLEAN_TICKETS_COLUMNS))
    once = cleaned_tickets(tickets)
    got = sorted((tuple(r) for r in once.collect()), key=repr)
    assert got == sorted((tuple(r) for r in cleaned_tickets(once).collect()), key=repr)
    assert {r[:8] for r in got} == {
        (1, 7, "AB1C", day, "03/2024", "S\u00e3o Paulo", "WEB", "SALE_APPROVED"),
        (2, None, None, None, "2024-13", "S\u00e3o Paulo", None, None),
        (3, 8, "A B", day, "2024-03\n", "S\u00e3o Paulo", "APP", "X"),
        (None, 8, "A", day, None, FILL_VALUE, "APP", "X"),
        (None, 9, "A", day, None, FILL_VALUE, "APP", "X"),
    }
