"""Tickets without a sale id come before all others, and none counts twice."""

import datetime as dt

import pytest

from farebook.operators.tickets import allocate_ticket_counts, first_booking, flag_first_purchase
from farebook.plans.purchases import purchases
from tests.replay import made_up_tickets, replayed_purchases, ticket_frame


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_purchases_equal_the_replayed_rules(spark, seed):
    tickets = made_up_tickets(150, seed, no_sale_id=0.4)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in purchases(ticket_frame(spark, tickets)).collect()}
    assert got == replayed_purchases(tickets)


def test_one_leg_over_two_dates(spark):
    # made-up tickets: one leg sold on two days, without any sale id
    leg = made_up_tickets(1, 1)[0] | {"sale_id": None, "customer_id": 1, "booking_ref": "A", "purchase_type": "WEB", "sale_status": "SALE_APPROVED"}
    tickets = ticket_frame(spark, [leg | {"purchase_date": dt.date(2024, 1, day)} for day in (1, 2)])
    assert sorted(r.approved_tickets for r in purchases(tickets).collect()) == [0, 2]
    assert sorted(r.approved_tickets for r in allocate_ticket_counts(tickets).collect()) == [0, 2]


def test_first_bookings(spark):
    tickets = made_up_tickets(150, 4, no_sale_id=0.4)
    frame = ticket_frame(spark, tickets)
    order = lambda t: tuple((t[c] is not None, t[c]) for c in ("purchase_date", "sale_id", "booking_ref"))
    want = {}
    for t in sorted(tickets, key=order):
        want.setdefault(t["customer_id"], (t["sale_id"], t["booking_ref"], t["purchase_date"]))
    got = first_booking(frame).collect()
    assert len(got) == len(want)
    assert {r.customer_id: (r.sale_id, r.booking_ref, r.purchase_date) for r in got} == want
    flagged = flag_first_purchase(frame.drop("landed_at")).collect()
    assert len(flagged) == len(tickets)
    assert {(r.customer_id, r.booking_ref) for r in flagged if r.is_first_purchase} == {(c, b) for c, (_, b, _) in want.items() if c and b}
