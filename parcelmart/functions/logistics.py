"""Column-level business rules of the parcel network.

Every rule is a ``when`` chain in which the first matching branch wins and a
NULL test never matches.  The rule tables are plain constants so that callers
can see, and if needed override, exactly which codes each branch covers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --- booking source ---------------------------------------------------------

#: Booking sources that are marketplaces.
MARKETPLACE_SOURCES = ("BUKALAPAK", "TOKOPEDIA")


def channel_group(source: Column | str) -> Column:
    """``MARKETPLACE``, ``CORPORATE`` or ``RETAIL`` from the exact booking source."""
    s = _c(source)
    return (
        F.when(s.isin(*MARKETPLACE_SOURCES), F.lit("MARKETPLACE"))
        .when(s == F.lit("CORPORATE"), F.lit("CORPORATE"))
        .otherwise(F.lit("RETAIL"))
    )


# --- sales channel from id prefixes -----------------------------------------

#: Waybill-number prefixes of drop-off agent bookings.
POS_PREFIXES = ("09", "10", "11")
#: Waybill-number prefixes of corporate bookings.
CORPORATE_PREFIXES = ("76", "77", "78", "95", "96", "97", "98", "99")


def classify_channel(no: Column | str, sid: Column | str, booked_by: Column | str) -> Column:
    """Sales channel from the waybill number, the shipment id and who booked it.

    The shipment-id tests of the marketplace and app branches stand on their
    own, without the waybill prefix, exactly as the channel rules define them.
    """
    no, sid, by = _c(no), _c(sid), _c(booked_by)
    two = F.substring(no, 1, 2)
    no88 = two == F.lit("88")
    return (
        F.when(two.isin(*POS_PREFIXES), F.lit("POS"))
        .when(
            two.isin(*CORPORATE_PREFIXES) | ((two == F.lit("19")) & (by == F.lit("internal"))),
            F.lit("CORPORATE"),
        )
        .when(
            (no88 & sid.startswith("B1")) | sid.rlike("^ {0,5}B2") | sid.rlike("^ {1,3}B"),
            F.lit("BUKALAPAK"),
        )
        .when(
            (no88 & sid.startswith("TK")) | sid.rlike("^ {1,3}T") | sid.contains("T1"),
            F.lit("TOKOPEDIA"),
        )
        .when(
            no88
            | ((two == F.lit("81")) & sid.startswith("AG"))
            | sid.startswith(" AG")
            | sid.rlike("^ ?A[DSP]"),
            F.lit("CUST APP"),
        )
        .when(no88 & sid.startswith("AW"), F.lit("WHATS APP"))
        .when((two == F.lit("19")) & (by == F.lit("pos")), F.lit("CBP"))
        .otherwise(F.lit("OTHER"))
    )


# --- journey stage ------------------------------------------------------------

#: Status codes folded into one canonical code.
STATUS_ALIASES = {"CARGO TRUCK": "TRUCK", "CARGO TRAIN": "E-CARGO", "CARGO PLANE": "E-CARGO"}

#: Canonical statuses of each leg of the journey; anything else is ``Finished``.
FIRST_MILE_STATUSES = ("BKD", "PUP", "STT ADJUSTED", "BAGGING", "CONS", "STI-SC", "STI", "STT REMOVE")
LINEHAUL_STATUSES = ("E-CARGO", "TRUCK", "SHORTLAND", "TRANSIT", "MIS-ROUTE")
LAST_MILE_STATUSES = ("STI-DEST", "STI DEST-SC", "HND", "DEL", "DEX", "HAL", "ODA", "REJECTED")

#: Statuses of shipments that are no longer open.
CLOSED_STATUSES = ("POD", "CNX", "POX", "CANX", "SCRAP", "RTS", "CODREJ")


def recode(col: Column | str, mapping: dict[str, str]) -> Column:
    """Replace mapped values; unmapped values (and NULL) pass through."""
    c = _c(col)
    out = None
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)) if out is None else out.when(c == F.lit(old), F.lit(new))
    return c if out is None else out.otherwise(c)


def status_system(status: Column | str) -> Column:
    return recode(status, STATUS_ALIASES)


def journey_stage(status_sys: Column | str) -> Column:
    """``First Mile``, ``Linehaul``, ``Last Mile`` or ``Finished`` of a canonical status."""
    s = _c(status_sys)
    return (
        F.when(s.isin(*FIRST_MILE_STATUSES), F.lit("First Mile"))
        .when(s.isin(*LINEHAUL_STATUSES), F.lit("Linehaul"))
        .when(s.isin(*LAST_MILE_STATUSES), F.lit("Last Mile"))
        .otherwise(F.lit("Finished"))
    )


# --- report state --------------------------------------------------------------

#: Statuses reported as cancelled.
CANCELLED_STATUSES = ("CANX", "CNX", "STT REMOVE")


def report_flag(status: Column | str, batch_date: Column, yesterday: Column, today: Column) -> Column:
    """``'1'`` cancelled, ``'2'`` any other status, ``'0'`` unknown or stale batch."""
    s = _c(status)
    flag = (
        F.when(s.isin(*CANCELLED_STATUSES), F.lit("1"))
        .when(s.isNull(), F.lit("0"))
        .otherwise(F.lit("2"))
    )
    fresh = (batch_date == yesterday) | (batch_date == today)
    return F.when(fresh, flag).otherwise(F.lit("0"))


# --- SLA verdicts -------------------------------------------------------------------

#: Statuses of cancelled shipments, verdict ``Closed``.
SLA_CLOSED_STATUSES = ("CNX", "STT REMOVE", "SCRAP", "CANX")
#: Statuses closed by force, verdict ``Forced Closed``.
SLA_FORCED_STATUSES = ("POX", "SPOD")
#: Statuses of delivered (or returned-on-delivery) shipments.
SLA_DELIVERED_STATUSES = ("POD", "CODREJ")


def sla_outcome(status: Column, pod_date: Column, taken_days: Column, age_days: Column, sla_max: Column) -> Column:
    """The seven-way SLA verdict."""
    delivered = status.isin(*SLA_DELIVERED_STATUSES) & pod_date.isNotNull()
    open_ = status.isNotNull() & ~status.isin(*SLA_DELIVERED_STATUSES) & pod_date.isNull()
    return (
        F.when(status.isin(*SLA_CLOSED_STATUSES), F.lit("Closed"))
        .when(status.isin(*SLA_FORCED_STATUSES), F.lit("Forced Closed"))
        .when(delivered & (taken_days <= sla_max), F.lit("Meet SLA"))
        .when(delivered, F.lit("Late SLA"))
        .when(open_ & (age_days >= sla_max), F.lit("ON PROCESS Late SLA"))
        .when(open_, F.lit("ON PROCESS Meet SLA"))
        .otherwise(F.lit("Undefined"))
    )


# --- route type ------------------------------------------------------------------


def route_type(origin: Column, destination: Column, origin_island: Column, dest_island: Column, product: Column) -> Column:
    """``INTRA-CITY``, ``INTRA-ISLAND``, ``INTER-ISLAND``, ``INTERNATIONAL`` or ``Undefined``."""
    known = origin_island.isNotNull() & dest_island.isNotNull()
    return (
        F.when(origin == destination, F.lit("INTRA-CITY"))
        .when(known & (origin_island == dest_island), F.lit("INTRA-ISLAND"))
        .when(known & (origin_island != dest_island), F.lit("INTER-ISLAND"))
        .when(product == F.lit("INTERPACK"), F.lit("INTERNATIONAL"))
        .otherwise(F.lit("Undefined"))
    )
