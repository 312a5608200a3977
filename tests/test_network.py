"""Hub backlog, fastest routes, zone suggestions and charge audit on hand-made rows and against brute force."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from parcelmart.plans import ledger, network, zones
from parcelmart.sources.tables import Tables

DAY = dt.date(2021, 10, 1)


def test_backlog_counts_days_between_scans(spark):
    scans = [
        ("p1", "A", "STI", "2021-09-29 01:00:00"),  # before the first day
        ("p1", "A", "STI", "2021-09-29 01:00:00"),
        ("p1", "B", "STI", "2021-10-02 17:30:00"),  # local time: the 3rd
        ("p1", "B", "POD", "2021-10-05 01:00:00"),
        ("p2", "A", None, "2021-10-01 01:00:00"),
        ("p3", "A", "STI", "no time"),
        ("p3", " ", "STI", "2021-10-01 01:00:00"),
    ]
    df = spark.createDataFrame(scans, "stt_piece_id string, history_location string, history_status string, history_created_at string")
    rows = {(r.history_location, r.day.day): (r.pieces, r.idle, r.oldest_days) for r in network.backlog_of(df, DAY, DAY + dt.timedelta(5)).collect()}
    assert rows == {
        ("A", 1): (2, 1, 2), ("A", 2): (2, 2, 3), ("A", 3): (1, 1, 2), ("A", 4): (1, 1, 3), ("A", 5): (1, 1, 4), ("A", 6): (1, 1, 5),
        ("B", 3): (1, 0, 0), ("B", 4): (1, 1, 1),
    }
    assert network.backlog_of(df.limit(0), DAY, DAY).count() == 0


def all_pairs(lanes):
    """Least hours between all cities, one possible transfer city after the other."""
    best = dict(lanes)
    cities = {c for pair in lanes for c in pair}
    for via in cities:
        for a in cities:
            for b in cities:
                if a != b and (a, via) in best and (via, b) in best:
                    best[a, b] = min(best.get((a, b), float("inf")), best[a, via] + best[via, b])
    return best


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_routes_are_the_shortest(spark, data_root, table_set):
    root = os.path.join(data_root, table_set)
    legs = {}
    for r in Tables(spark, root).cargo_leg.collect():
        if r.cargo_created_at and r.cargo_arrived_at and r.cargo_arrived_at >= r.cargo_created_at and r.cargo_origin != r.cargo_destination:
            legs[r.leg_id] = (r.cargo_origin, r.cargo_destination), (r.cargo_arrived_at - r.cargo_created_at).total_seconds() / 3600
    times = {}
    for lane, hours in legs.values():
        times.setdefault(lane, []).append(hours)
    lanes = {lane: sum(t) / len(t) for lane, t in times.items()}
    rows = {(r.origin, r.destination): r for r in network.fastest_cargo_routes(spark, root).collect()}
    expected = all_pairs(lanes)
    assert {k: r.hours for k, r in rows.items()} == pytest.approx(expected)
    for (a, b), r in rows.items():
        cities = r.route.split("-")
        assert (cities[0], cities[-1]) == (a, b) and len(set(cities)) == len(cities)
        assert sum(lanes[lane] for lane in zip(cities, cities[1:])) == pytest.approx(r.hours)
        assert r.direct_hours == (pytest.approx(lanes[a, b]) if (a, b) in lanes else None)


def test_long_chain_of_instant_lanes(spark):
    lanes = spark.createDataFrame([(f"c{i}", f"c{i + 1}", 0) for i in range(9)] + [("c9", "c0", 0)], "origin string, destination string, ns long")
    rows = {(r.origin, r.destination): r for r in network.shortest_routes(lanes).collect()}
    assert len(rows) == 90 and rows["c1", "c0"].lanes == 9 and rows["c0", "c1"].tail == "-c1"
    assert network.shortest_routes(lanes.limit(0)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_plain_address(spark):
    df = spark.createDataFrame([(" Kota  Baru (p),, jawa (PL)Barat ",), ("(V), ",)], "a string")
    assert [r[0] for r in df.select(zones.plain_address("a")).collect()] == ["KOTA BARU,JAWA BARAT", ""]


def test_closest_known_address_of_the_city(spark):
    waybill = spark.createDataFrame(
        [("Kota Baro, Jawa", "X")] * 2 + [("AREA,SUB,REG", "X"), ("Kota Baru", "Y"), ("(P)", "X"), (None, "X"), ("Elsewhere", "Z")],
        "fwd_area_dest string, destination string",
    )
    known = [
        ("Kota Baru,Jawa", "X", "k", "r", "B"), ("Kota Baru,Jawa", "X", "k", "r", "B"), ("Kota Bara,Jawa", "X", "k", "r", "C"),
        ("Kota Baro,Jawa", "X", "k", "r", None), ("Far Away", "Y", "k", "r", "D"),
    ]
    zone_map = spark.createDataFrame(known, "mapping_city string, threelc string, kab_kota string, update_ket_oktober string, update_zona_oktober string")
    rows = {(r.fwd_area_dest, r.destination): tuple(r)[2:] for r in zones.suggestions_of(waybill, zone_map).collect()}
    assert rows == {
        ("Kota Baro, Jawa", "X"): ("Kota Bara,Jawa", "C", 1, 2),
        ("AREA,SUB,REG", "X"): ("Kota Bara,Jawa", "C", edits("AREA,SUB,REG", "KOTA BARA,JAWA"), 1),
        ("Kota Baru", "Y"): ("Far Away", "D", edits("KOTA BARU", "FAR AWAY"), 1),
    }


def test_charges_that_do_not_add_up(spark):
    at = dt.datetime(2021, 10, 1)
    waybill = spark.createDataFrame(
        [(i, no, at, "pos", status, None if amount is None else Decimal(amount)) for i, (no, status, amount) in enumerate(
            [("right", "POD", 10), ("twice", "POD", 10), ("never", None, 10), ("kept", "CANX", 10), ("back", "CNX", 10), ("unknown", "POD", None)])],
        "stt_id long, stt_no string, stt_updated_at timestamp_ntz, pos_code string, last_status string, stt_total_amount decimal(18,2)",
    )
    entries = [
        (1, "right", "booking", 10, "debit"), (1, "right", "booking", 10, "debit"), (2, "right", "cod_fee", 3, "debit"),
        (3, "twice", "booking", 10, "debit"), (4, "twice", "booking", 10, "debit"), (5, "kept", "booking", 10, "debit"),
        (6, "back", "booking", 10, "debit"), (7, "back", "booking_cancel", 10, "credit"), (8, "never", "booking", None, "debit"), (9, None, "booking", 1, "debit"),
    ]
    led = spark.createDataFrame(
        [(i, no, kind, None if a is None else Decimal(a), act, at) for i, no, kind, a, act in entries],
        "pg_trx_id long, pg_trx_stt_no string, pg_trx_type string, pg_trx_amount decimal(18,2), pg_trx_activity string, pg_trx_created_at timestamp_ntz",
    )
    rows = {r.stt_no: (r.bookings, r.charged, r.due, r.difference) for r in ledger.charge_differences(waybill, led).collect()}
    assert rows == {"twice": (2, 20, 10, 10), "never": (1, 0, 10, -10), "kept": (1, 10, 0, 10), "unknown": (0, 0, None, None)}
