"""The purchase rules applied to a few tickets in plain Python, to compare the jobs with."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from farebook.schema import FILL_VALUE, PURCHASE_CLASS_RULES

FIELDS = ("sale_id", "customer_id", "booking_ref", "purchase_date", "purchase_month", "destination", "purchase_type", "sale_status", "landed_at")


def _order(value):
    return (value is not None, value)


def replayed_purchases(tickets: list[dict]) -> dict[tuple, tuple]:
    """Approved and cancelled tickets and the label of each purchase row, by its six columns."""
    tickets = [t | {"destination": FILL_VALUE if t["destination"] is None else t["destination"]} for t in tickets]
    legs, bookings, firsts, rows = defaultdict(list), defaultdict(list), {}, defaultdict(list)
    for t in tickets:
        key = tuple(t[c] for c in ("customer_id", "booking_ref", "purchase_date", "destination", "purchase_month", "purchase_type"))
        legs[key[0], key[1], key[5], key[3]].append((_order(t["sale_id"]), _order(key[2]), _order(key[4]), key))
        bookings[key[:2]].append(t["sale_status"])
        first = (_order(key[2]), _order(t["sale_id"]), _order(key[1]))
        firsts[key[0]] = min(firsts.get(key[0], first), first)
        rows[key].append(t["sale_status"])
    totals = {}
    for (customer, booking), found in bookings.items():
        approved, canceled = found.count("SALE_APPROVED"), found.count("SALE_CANCELED")
        if customer is not None and approved + canceled:
            totals[customer] = totals.get(customer, 0) + (approved > (0 if booking is None else canceled))
    out = {}
    for key, mine in rows.items():
        leg = (key[0], key[1], key[5], key[3])
        approved = canceled = 0
        if min(legs[leg])[3] == key:
            if None in leg:
                approved = canceled = None if len(mine) == 1 else 0
            else:
                found = [s for k, statuses in rows.items() if (k[0], k[1], k[5], k[3]) == leg for s in statuses]
                approved, canceled = found.count("SALE_APPROVED"), -found.count("SALE_CANCELED")
        net = int(approved is not None and approved + canceled > 0)
        first = None if None in key[:2] else firsts[key[0]][2][1] == key[1]
        total = totals.get(key[0])
        fits = (
            label
            for low, high, status, wanted, label in PURCHASE_CLASS_RULES
            if total is not None and total >= low and (high is None or total <= high) and net == status and (wanted is None or first is wanted)
        )
        out[key] = (approved, canceled, next(fits, None))
    return out


def made_up_tickets(count: int, seed: int, no_sale_id: float = 0.0) -> list[dict]:
    """Invented tickets of a few customers, full of ties, missing values and late arrivals."""
    rng = random.Random(seed)
    pick = lambda *values: rng.choice(values)
    out = []
    for number in range(count):
        day = rng.randrange(40)
        ticket = {
            "sale_id": None if rng.random() < no_sale_id else 1000 - number if number % 5 == 0 else number,
            "customer_id": pick(1, 2, 3, 3, 3, 4, 5, None),
            "booking_ref": pick("A", "B", "C", "D", None),
            "purchase_date": None if day == 0 else dt.date(2024, 1, 1) + dt.timedelta(day // 4),
            "purchase_month": pick("01/2024", "01/2024", None),
            "destination": pick("Rio", "Recife", None),
            "purchase_type": pick("WEB", "WEB", "APP", None),
            "sale_status": pick("SALE_APPROVED", "SALE_APPROVED", "SALE_CANCELED", "SALE_CANCELED", "SALE_PENDING", None),
            "landed_at": dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * rng.randrange(4 * count)),
        }
        out.append(ticket)
        if number % 11 == 0 and ticket["sale_id"] is not None:
            out.append(dict(ticket))
    return out


def ticket_frame(spark, tickets: list[dict]):
    schema = (
        "sale_id long, customer_id long, booking_ref string, purchase_date date, purchase_month string, "
        "destination string, purchase_type string, sale_status string, landed_at timestamp"
    )
    rows = [tuple(t[c].replace(tzinfo=dt.timezone.utc) if c == "landed_at" else t[c] for c in FIELDS) for t in tickets]
    return spark.createDataFrame(rows, schema)
