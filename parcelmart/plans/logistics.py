"""Delivery-SLA, route, zone and stuck-shipment marts over the waybill table.

Every per-waybill rule here is a lookup against a small dimension (districts,
lane estimates, zones) followed by column expressions.  The dimensions keep a
fixed size however large the waybill table grows, so Spark broadcasts them
(its size threshold checks the plan statistics, and adaptive execution checks
the real sizes at run time; a dimension that outgrew the threshold would fall
back to a shuffle join).  The waybill side is then never shuffled until the
final aggregation, whose partial aggregation absorbs hot districts and clients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.functions import dates as D
from parcelmart.functions import logistics as L
from parcelmart.functions.text import like_any_case, route_key, strip_marker, third_char_digit
from parcelmart.plans.journeys import cargo_summary
from parcelmart.sources.tables import Tables

#: Fixed clock of the reports (UTC).
DEFAULT_AS_OF = "2021-11-15 20:00:00"
#: First booking date of the stuck-shipment report.
STUCK_SINCE = "2021-10-17"
#: User-name fragment that marks test bookings (compared ignoring case).
TEST_BOOKING_MARK = "testing"
#: Lane estimates priced for drop-off agents.
POS_ESTIMATE_TYPE = "pos"
#: Products priced under another product's lane estimate.
ESTIMATE_PRODUCT_ALIASES = {"LANDPACK": "JAGOPACK"}


# --- filters ------------------------------------------------------------------------


def without_test_bookings(waybill: DataFrame) -> DataFrame:
    """Drop bookings made by test users; a NULL user name drops too."""
    return waybill.filter(~like_any_case("created_name", TEST_BOOKING_MARK))


def test_booking_filter(spark: SparkSession, root: str) -> DataFrame:
    """Waybills without test bookings, every column unchanged."""
    return without_test_bookings(Tables(spark, root).waybill)


# --- corporate agreements -----------------------------------------------------------

#: Booking source of corporate clients, and the agreement that promises delivery within a day.
CORPORATE_SOURCE, ONE_DAY_AGREEMENT = "CORPORATE", "Onepack"


def with_agreed_product(waybill: DataFrame, corporate_sla: DataFrame) -> DataFrame:
    """Replace ``product`` by ``ONEPACK`` for clients with a one-day agreement; ``booked_product`` keeps the old one.

    Texts are compared exactly.  A client listed several times has an agreement
    if any of its rows is one, and never multiplies a waybill.
    """
    agreed = corporate_sla.filter((F.col("sla_edit") == ONE_DAY_AGREEMENT) & F.col("nama_customer").isNotNull())
    clients = agreed.select(F.col("code_customer").alias("_client")).distinct()
    match = (waybill["client_code"] == clients["_client"]) & (waybill["source"] == CORPORATE_SOURCE)
    product = F.when(F.col("_client").isNotNull(), F.lit("ONEPACK")).otherwise(F.col("booked_product"))
    return waybill.join(clients, match, "left").withColumnRenamed("product", "booked_product").withColumn("product", product).drop("_client")


# --- promised days ------------------------------------------------------------------


def _estimate_product(product: Column) -> Column:
    return L.recode(product, ESTIMATE_PRODUCT_ALIASES)


def lane_days_table(lane_estimate: DataFrame, estimate_type: str | None) -> DataFrame:
    """Lane estimates as ``(origin, destination, product, lane_days)``; repeats stay."""
    lanes = lane_estimate
    if estimate_type is not None:
        lanes = lanes.filter(F.col("estimate_sla_type") == F.lit(estimate_type))
    return lanes.select(
        F.col("estimate_sla_origin").alias("_lane_origin"),
        F.col("estimate_sla_destination").alias("_lane_destination"),
        F.col("estimate_sla_product").alias("_lane_product"),
        third_char_digit("estimate_sla").alias("_lane_days"),
    )


def with_promised_days(waybill: DataFrame, district: DataFrame, lane_estimate: DataFrame, estimate_type: str | None = POS_ESTIMATE_TYPE) -> DataFrame:
    """Append ``sla_origin``, ``sla_destination``, ``lane_days`` and ``sla_max``.

    Each matching district and lane row gives its own output row (district names
    are not unique and lanes repeat); a waybill without a match keeps one row
    with zeros.
    """
    orig = district.select(F.col("district_name").alias("_o_name"), F.col("sla_origin").alias("_sla_origin"))
    dest = district.select(F.col("district_name").alias("_d_name"), F.col("sla_destination").alias("_sla_destination"))
    lanes = lane_days_table(lane_estimate, estimate_type)
    w = waybill.withColumn("_est_product", _estimate_product(F.col("product")))
    j = (
        w.join(orig, w["origin_district"] == orig["_o_name"], "left")
        .join(dest, w["destination_district"] == dest["_d_name"], "left")
        .join(
            lanes,
            (w["origin"] == lanes["_lane_origin"])
            & (w["destination"] == lanes["_lane_destination"])
            & (w["_est_product"] == lanes["_lane_product"]),
            "left",
        )
    )
    so = F.coalesce(F.col("_sla_origin"), F.lit(0))
    sd = F.coalesce(F.col("_sla_destination"), F.lit(0))
    ld = F.coalesce(F.col("_lane_days"), F.lit(0))
    return (
        j.withColumn("sla_origin", so.cast("int"))
        .withColumn("sla_destination", sd.cast("int"))
        .withColumn("lane_days", ld.cast("int"))
        .withColumn("sla_max", (so + sd + ld).cast("int"))
        .drop("_o_name", "_sla_origin", "_d_name", "_sla_destination", "_lane_origin", "_lane_destination", "_lane_product", "_lane_days", "_est_product")
    )


def promised_days(spark: SparkSession, root: str) -> DataFrame:
    """Promised delivery days per waybill (lane estimates of drop-off agents)."""
    t = Tables(spark, root)
    w = t.waybill.select("stt_id", "stt_no", "origin", "destination", "origin_district", "destination_district", "product")
    return with_promised_days(w, t.district, t.lane_estimate).select(
        "stt_id", "stt_no", "sla_origin", "sla_destination", "lane_days", "sla_max"
    )


# --- SLA verdict ------------------------------------------------------------------------


def with_sla_outcome(df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Append ``eta_sla``, ``act_sla``, ``diff_sla`` and the verdict ``on_process``.

    ``now`` is the UTC date of ``as_of``; day counts are calendar-date differences.
    """
    now = D.date_lit(D.utc_today(as_of))
    booked, pod, status, sla_max = F.col("stt_booked_at"), F.col("stt_pod_date"), F.col("last_status"), F.col("sla_max")
    eta = D.shift_days(booked, sla_max)
    taken = D.day_diff(booked, pod)
    act = F.when(pod.isNotNull(), taken).when(status.isin(*L.SLA_DELIVERED_STATUSES), F.lit(0))
    diff = F.when(pod.isNotNull(), taken).otherwise(D.day_diff(now, eta))
    age = D.day_diff(booked, now)
    return (
        df.withColumn("eta_sla", eta)
        .withColumn("act_sla", act.cast("int"))
        .withColumn("diff_sla", diff.cast("int"))
        .withColumn("on_process", L.sla_outcome(status, pod, taken, age, sla_max))
    )


def sla_outcome(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Promised date, actual and remaining days and the SLA verdict per waybill."""
    t = Tables(spark, root)
    w = t.waybill.select(
        "stt_id", "stt_no", "origin", "destination", "origin_district", "destination_district", "product",
        "stt_booked_at", "stt_pod_date", "last_status",
    )
    out = with_sla_outcome(with_promised_days(w, t.district, t.lane_estimate), as_of)
    return out.select("stt_id", "stt_no", "sla_max", "eta_sla", "act_sla", "diff_sla", "on_process")


# --- route type -----------------------------------------------------------------------


def city_islands(district: DataFrame) -> DataFrame:
    """Distinct ``(city_code, island)`` pairs with a known island."""
    return district.filter(F.col("island").isNotNull()).select("city_code", "island").distinct()


def with_route_type(df: DataFrame, district: DataFrame) -> DataFrame:
    """Append ``origin_island``, ``destination_island`` and ``route_type``.

    A city listed under two islands gives one row per island pair.
    """
    islands = city_islands(district)
    oi = islands.select(F.col("city_code").alias("_oi_code"), F.col("island").alias("origin_island"))
    di = islands.select(F.col("city_code").alias("_di_code"), F.col("island").alias("destination_island"))
    j = df.join(oi, df["origin"] == oi["_oi_code"], "left").join(di, df["destination"] == di["_di_code"], "left")
    rt = L.route_type(F.col("origin"), F.col("destination"), F.col("origin_island"), F.col("destination_island"), F.col("product"))
    return j.withColumn("route_type", rt).drop("_oi_code", "_di_code")


def route_type(spark: SparkSession, root: str) -> DataFrame:
    """Route class of each waybill: intra-city, intra-island, inter-island, international."""
    t = Tables(spark, root)
    w = t.waybill.select("stt_id", "stt_no", "origin", "destination", "product")
    return with_route_type(w, t.district).select("stt_id", "stt_no", "origin_island", "destination_island", "route_type")


# --- the flagship summary -----------------------------------------------------------------


def sla_meet_summary(waybill: DataFrame, district: DataFrame, lane_estimate: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Shipments, SLA met, late and open-late counts per booking month and route type.

    The verdict and the route type each come from their own lookups; chaining
    both lookups on one waybill stream yields exactly the rows of joining the two
    per-waybill results by ``stt_id``, without shuffling the waybills.
    """
    w = without_test_bookings(waybill).select(
        "stt_id", "origin", "destination", "origin_district", "destination_district", "product",
        "stt_booked_at", "stt_pod_date", "last_status",
    )
    rows = with_route_type(with_sla_outcome(with_promised_days(w, district, lane_estimate), as_of), district)
    verdict = F.col("on_process")
    agg = rows.groupBy(D.month_label("stt_booked_at").alias("month"), "route_type").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(verdict == F.lit("Meet SLA")).alias("meet"),
        F.count_if(verdict == F.lit("Late SLA")).alias("late"),
        F.count_if(verdict == F.lit("ON PROCESS Late SLA")).alias("open_late"),
    )
    denom = F.col("meet") + F.col("late")
    return agg.withColumn("meet_rate", F.when(denom > 0, F.col("meet") / denom))


def sla_meet_by_month_route(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How many shipments met their SLA, by booking month and route type."""
    t = Tables(spark, root)
    return sla_meet_summary(t.waybill, t.district, t.lane_estimate, as_of)


# --- milestones ---------------------------------------------------------------------------


def with_leg_durations(milestone: DataFrame) -> DataFrame:
    """Append first, middle and last mile in calendar days (negative when out of order)."""
    return (
        milestone.withColumn("first_mile", D.day_diff("bkd", "sti"))
        .withColumn("middle_mile", D.day_diff("sti", "sti_dest"))
        .withColumn("last_mile", D.day_diff("sti_dest", "pod"))
    )


def leg_durations(spark: SparkSession, root: str) -> DataFrame:
    """First, middle and last mile durations per milestone row."""
    m = Tables(spark, root).milestone.select("stt_no", "bkd", "sti", "sti_dest", "pod")
    return with_leg_durations(m).select("stt_no", "first_mile", "middle_mile", "last_mile")


# --- channel and stage -------------------------------------------------------------------


def channel_group(spark: SparkSession, root: str) -> DataFrame:
    w = Tables(spark, root).waybill
    return w.select("stt_id", "source", L.channel_group(F.col("source")).alias("channel_group"))


def classify_channel(spark: SparkSession, root: str) -> DataFrame:
    w = Tables(spark, root).waybill
    return w.select(
        "stt_id", "stt_no",
        L.classify_channel("stt_no", "stt_shipment_id", "stt_booked_by_type").alias("channel"),
    )


def with_journey_stage(df: DataFrame) -> DataFrame:
    sys_ = L.status_system(F.col("last_status"))
    return df.withColumn("status_system", sys_).withColumn("stage", L.journey_stage(F.col("status_system")))


def journey_stage(spark: SparkSession, root: str) -> DataFrame:
    w = Tables(spark, root).waybill.select("stt_id", "last_status")
    return with_journey_stage(w).select("stt_id", "last_status", "status_system", "stage")


# --- deadlines and stuck flags -------------------------------------------------------------


def _distinct_sla_options(waybill: DataFrame, district: DataFrame, lane_estimate: DataFrame) -> DataFrame:
    """Append ``sla_max``: one row per distinct promised-days value of each waybill.

    The lookups are reduced to arrays of day values per key first, so the
    distinct combinations are formed inside each waybill row, with no shuffle
    of the waybill table.
    """
    o = district.groupBy(F.col("district_name").alias("_o_name")).agg(
        F.collect_list(F.coalesce(F.col("sla_origin"), F.lit(0))).alias("_o_days")
    )
    d = district.groupBy(F.col("district_name").alias("_d_name")).agg(
        F.collect_list(F.coalesce(F.col("sla_destination"), F.lit(0))).alias("_d_days")
    )
    lanes = (
        lane_days_table(lane_estimate, None)
        .groupBy("_lane_origin", "_lane_destination", "_lane_product")
        .agg(F.array_distinct(F.collect_list("_lane_days")).alias("_l_days"))
    )
    w = waybill.withColumn("_est_product", _estimate_product(F.col("product")))
    j = (
        w.join(o, w["origin_district"] == o["_o_name"], "left")
        .join(d, w["destination_district"] == d["_d_name"], "left")
        .join(
            lanes,
            (w["origin"] == lanes["_lane_origin"])
            & (w["destination"] == lanes["_lane_destination"])
            & (w["_est_product"] == lanes["_lane_product"]),
            "left",
        )
    )
    zero = F.array(F.lit(0))
    od = F.coalesce(F.array_distinct("_o_days"), zero)
    dd = F.coalesce(F.array_distinct("_d_days"), zero)
    ld = F.coalesce(F.col("_l_days"), zero)
    sums = F.array_distinct(
        F.flatten(F.transform(od, lambda x: F.flatten(F.transform(dd, lambda y: F.transform(ld, lambda z: x + y + z)))))
    )
    return (
        j.withColumn("sla_max", F.explode(sums))
        .withColumn("sla_max", F.col("sla_max").cast("int"))
        .drop("_o_name", "_o_days", "_d_name", "_d_days", "_lane_origin", "_lane_destination", "_lane_product", "_l_days", "_est_product")
    )


def with_status_deadlines(df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Append next-scan and delivery deadlines and the time left at ``as_of`` + 7 h."""
    now = D.shift_hours(D.ts_lit(as_of), D.LOCAL_OFFSET_HOURS)
    product = F.col("product")
    onepack = product == F.lit("ONEPACK")
    status_params = F.when(onepack, F.lit(8)).when(product.isNotNull(), F.lit(24))
    eta_status = F.when(onepack, D.shift_hours("stt_updated_at", 8)).otherwise(D.shift_hours("stt_updated_at", 24))
    stt_sla_max = F.when(onepack, F.lit(1)).otherwise(F.col("sla_max"))
    return (
        df.withColumn("status_params", status_params.cast("int"))
        .withColumn("stt_sla_max", stt_sla_max.cast("int"))
        .withColumn("eta_status", eta_status)
        .withColumn("eta_sla", D.shift_days("stt_booked_at", F.col("stt_sla_max")))
        .withColumn("diff_status", D.hour_diff(now, F.col("eta_status")).cast("bigint"))
        .withColumn("diff_sla", D.day_diff(now, F.col("eta_sla")).cast("int"))
    )


def status_deadlines(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Next-scan and delivery deadlines per waybill and distinct promised-days value."""
    t = Tables(spark, root)
    w = t.waybill.select(
        "stt_id", "stt_no", "origin", "destination", "origin_district", "destination_district",
        "product", "stt_booked_at", "stt_updated_at",
    )
    out = with_status_deadlines(_distinct_sla_options(w, t.district, t.lane_estimate), as_of)
    return out.select("stt_id", "stt_no", "product", "status_params", "stt_sla_max", "eta_status", "eta_sla", "diff_status", "diff_sla")


def with_stuck_flags(df: DataFrame) -> DataFrame:
    """Append ``valid_status``, ``valid_sla``, ``valid_final``: ``'FALSE'`` marks a stuck waybill."""
    product, stage = F.col("product"), F.col("stage")
    ds, dl = F.col("diff_status"), F.col("diff_sla")
    onepack = product == F.lit("ONEPACK")
    early = stage.isin("First Mile", "Linehaul")
    last = stage == F.lit("Last Mile")
    status_bad = F.when(onepack, ds <= 0).otherwise(ds <= -1)
    sla_bad = (
        F.when(onepack, dl <= 0)
        .when(early, dl <= 1)
        .when(last, dl <= 0)
        .otherwise(F.lit(False))
    )
    sb, lb = F.coalesce(status_bad, F.lit(False)), F.coalesce(sla_bad, F.lit(False))
    final_bad = F.when(onepack, sb).when(early, lb).when(last, sb & lb).otherwise(F.lit(False))

    def flag(bad: Column) -> Column:
        return F.when(product.isNotNull() & bad, F.lit("FALSE")).otherwise(F.lit("TRUE"))

    return df.withColumn("valid_status", flag(sb)).withColumn("valid_sla", flag(lb)).withColumn("valid_final", flag(final_bad))


def _stuck_rows(t: Tables, as_of: str, open_only: bool) -> DataFrame:
    w = t.waybill.select(
        "stt_id", "stt_no", "stt_shipment_id", "stt_booked_by_type", "origin", "destination",
        "origin_district", "destination_district", "product", "last_status", "stt_booked_at", "stt_updated_at",
    )
    if open_only:
        w = w.filter(
            F.col("last_status").isNotNull()
            & ~F.col("last_status").isin(*L.CLOSED_STATUSES)
            & D.local_between("stt_booked_at", STUCK_SINCE, D.utc_today(as_of))
        )
    rows = with_stuck_flags(with_status_deadlines(_distinct_sla_options(w, t.district, t.lane_estimate), as_of).transform(with_journey_stage))
    return rows.withColumn("channel", L.classify_channel("stt_no", "stt_shipment_id", "stt_booked_by_type"))


def stuck_flags(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stuck flags per waybill and distinct promised-days value."""
    rows = _stuck_rows(Tables(spark, root), as_of, open_only=False)
    return rows.select("stt_id", "stt_no", "stage", "valid_status", "valid_sla", "valid_final")


def stuck_counts_by_stage(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open and stuck waybill rows per channel and journey stage."""
    rows = _stuck_rows(Tables(spark, root), as_of, open_only=True)
    return rows.groupBy("channel", "stage").agg(
        F.count(F.lit(1)).alias("open_rows"),
        F.count_if(F.col("valid_final") == F.lit("FALSE")).alias("stuck_rows"),
    )


#: Columns of the stuck-shipment table.
STUCK_COLUMNS = (
    "stt_id", "stt_no", "stt_shipment_id", "stt_booked_by_type", "product", "last_status", "status_system",
    "stage", "channel", "origin", "destination", "stt_booked_at", "stt_updated_at", "status_params",
    "stt_sla_max", "eta_status", "eta_sla", "diff_status", "diff_sla", "valid_status", "valid_sla", "valid_final",
)


def stuck_shipments(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open shipments booked since the stuck-report start, with deadlines and stuck flags.

    The result replaces the stuck-shipment table by ``stt_no``
    (:func:`parcelmart.operators.merge.replace_by_key`) and is exported with
    :func:`parcelmart.sources.files.export_single_file`.
    """
    rows = _stuck_rows(Tables(spark, root), as_of, open_only=True)
    return rows.select(*STUCK_COLUMNS)


def tickets_to_open(stuck: DataFrame, ticket: DataFrame) -> DataFrame:
    """Stuck shipments without a ticket, open or closed, for their journey stage: one row per number and stage.

    Values come from the row with the greatest ``stt_id`` and its earliest
    deadline.  Tickets match after trimming, ignoring case.
    """
    text = lambda c: F.lower(F.trim(c))
    known = ticket.select(text("stt_no").alias("_no"), text("grouping").alias("_stage")).distinct()
    missing = stuck.join(known, (text(stuck["stt_no"]) == known["_no"]) & (text(stuck["stage"]) == known["_stage"]), "left_anti")
    first = F.min(F.struct((-F.col("stt_id")).alias("order"), "eta_sla", "stt_id", "channel", "last_status")).alias("f")
    return missing.groupBy("stt_no", "stage").agg(first).select("stt_no", "stage", "f.stt_id", "f.channel", "f.last_status", "f.eta_sla")


def stuck_ticket_queue(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Support tickets to open now for stuck shipments."""
    t = Tables(spark, root)
    return tickets_to_open(_stuck_rows(t, as_of, open_only=True).filter(F.col("valid_final") == "FALSE"), t.ticket)


# --- report flag --------------------------------------------------------------------------


def batch_date(as_of: str) -> Column:
    """``da_batchdate``: the UTC date of ``as_of`` minus one day."""
    return F.date_sub(D.date_lit(D.utc_today(as_of)), 1)


def report_flag_column(status: Column | str, as_of: str) -> Column:
    today = D.utc_today(as_of)
    return L.report_flag(
        status, batch_date(as_of), F.date_sub(D.date_lit(today), 1), D.date_lit(today)
    )


def report_flag(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Report state code per waybill, reset for a stale batch date."""
    w = Tables(spark, root).waybill
    return w.select(
        "stt_id",
        F.col("last_status").alias("status"),
        batch_date(as_of).alias("da_batchdate"),
        report_flag_column("last_status", as_of).alias("flag"),
    )


# --- counts -----------------------------------------------------------------------------


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bookings per UTC calendar day."""
    w = Tables(spark, root).waybill
    return w.groupBy(F.to_date("stt_booked_at").alias("day")).agg(F.count(F.lit(1)).alias("rows"))


def reconcile_counts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, start: str = "2021-09-01") -> DataFrame:
    """Daily counts of three table pairs side by side with their differences.

    All five counts come from one tagged union and one aggregation.  A day with
    no rows in a table has a NULL count (and NULL difference), not 0; only the
    booking days of the waybill table form the day spine.
    """
    t = Tables(spark, root)
    lo, hi = D.date_lit(start), D.date_lit(D.utc_today(as_of))
    parts = [
        t.waybill.select(F.to_date("stt_booked_at").alias("day"), F.lit("booked").alias("tag")),
        t.milestone.select(F.to_date("bkd").alias("day"), F.lit("snap_booked").alias("tag")),
        t.waybill.select(F.to_date("stt_pod_date").alias("day"), F.lit("delivered").alias("tag")),
        t.milestone.select(F.to_date("pod").alias("day"), F.lit("snap_delivered").alias("tag")),
        t.ledger_entry.filter(F.col("pg_trx_type") == F.lit("booking")).select(
            F.to_date("pg_trx_created_at").alias("day"), F.lit("ledger_bookings").alias("tag")
        ),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    tags = ["booked", "snap_booked", "delivered", "snap_delivered", "ledger_bookings"]
    counts = (
        u.filter(F.col("day").between(lo, hi))
        .groupBy("day")
        .agg(*[F.sum(F.when(F.col("tag") == F.lit(k), F.lit(1).cast("bigint"))).alias(k) for k in tags])
        .filter(F.col("booked").isNotNull())
    )
    return counts.select(
        "day",
        "booked", "snap_booked", (F.col("booked") - F.col("snap_booked")).alias("diff_booked"),
        "delivered", "snap_delivered", (F.col("delivered") - F.col("snap_delivered")).alias("diff_delivered"),
        "ledger_bookings", (F.col("booked") - F.col("ledger_bookings")).alias("diff_ledger"),
    ).orderBy(F.col("day").desc())


def lane_volume_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest lanes of each booking month (ties by lane text)."""
    from parcelmart.operators.reshape import top_k

    w = Tables(spark, root).waybill
    lanes = (
        w.select(D.month_label("stt_booked_at").alias("month"), route_key("origin", "destination").alias("lane"))
        .filter(F.col("lane").isNotNull())
        .groupBy("month", "lane")
        .agg(F.count(F.lit(1)).alias("waybills"))
    )
    ranked = top_k(lanes, ["month"], [F.col("waybills").desc(), F.col("lane").asc()], k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "lane", "waybills")


def delivery_hours_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of booking-to-delivery hours per lane and product."""
    w = Tables(spark, root).waybill.filter(F.col("stt_pod_date").isNotNull())
    hours = F.timestamp_diff("MICROSECOND", F.col("stt_booked_at"), F.col("stt_pod_date")).cast("double") / F.lit(3.6e9)
    return (
        w.select("origin", "destination", "product", hours.alias("hours"))
        .groupBy("origin", "destination", "product")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.percentile_approx("hours", 0.5, accuracy).alias("p50"),
            F.percentile_approx("hours", 0.9, accuracy).alias("p90"),
        )
    )


def waybill_current(spark: SparkSession, root: str) -> DataFrame:
    """One row per waybill number: the most recently updated record (ties: greatest ``stt_id``)."""
    from parcelmart.operators.reshape import max_row_per_key

    return max_row_per_key(Tables(spark, root).waybill, "stt_no", ["stt_updated_at", "stt_id"])


# --- zones ---------------------------------------------------------------------------------


def zone_tiers(zone_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two zone lookups: exact area, city and regency; and sub-district with regency."""
    mc = F.col("mapping_city")
    tier1 = zone_map.select(
        F.concat(F.split_part(mc, F.lit(","), F.lit(1)), F.lit(", "), F.split_part(mc, F.lit(","), F.lit(2))).alias("_t1_mapping"),
        F.col("threelc").alias("_t1_code"),
        F.col("kab_kota").alias("_t1_kab"),
        F.col("update_ket_oktober").alias("_t1_ket"),
        F.col("update_zona_oktober").alias("_t1_zone"),
    ).distinct()
    tier2 = (
        zone_map.select(
            F.concat(F.split_part(mc, F.lit(","), F.lit(2)), F.lit(", "), F.split_part(mc, F.lit(","), F.lit(3))).alias("_t2_mapping"),
            F.col("threelc").alias("_t2_code"),
            F.col("update_ket_oktober").alias("_t2_ket"),
            F.col("update_zona_oktober").alias("_t2_zone_raw"),
        )
        .groupBy("_t2_mapping", "_t2_code", "_t2_ket")
        .agg(F.max("_t2_zone_raw").alias("_t2_zone"))
    )
    return tier1, tier2


def with_zone(df: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Append ``update_ket_oktober`` and ``zone`` from ``fwd_area_dest`` and ``destination``.

    Tier 1 matches the marker-free ``area,sub-district`` key against the zone
    rows' ``area, sub-district`` (the separators differ on purpose), the city
    code and the trimmed regency; trailing blanks do not count.  Tier 2 applies
    only to addresses without a regency part (or a blank one) and matches the trimmed key
    against the zone rows' trimmed ``sub-district, regency``.  Remark and zone
    each take tier 1, else tier 2; several matches give several rows; a missing
    zone is ``Undefined``.
    """
    tier1, tier2 = zone_tiers(zone_map)
    area = F.col("fwd_area_dest")
    key = strip_marker(F.concat(F.split_part(area, F.lit(","), F.lit(1)), F.lit(","), F.split_part(area, F.lit(","), F.lit(2))))
    tail = strip_marker(F.split_part(area, F.lit(","), F.lit(3)))
    x = df.withColumn("_zkey", key).withColumn("_ztail", tail)
    j1 = x.join(
        tier1,
        (F.rtrim(x["_zkey"]) == F.rtrim(tier1["_t1_mapping"]))
        & (F.rtrim(x["destination"]) == F.rtrim(tier1["_t1_code"]))
        & (F.trim(x["_ztail"]) == F.trim(tier1["_t1_kab"])),
        "left",
    )
    j2 = j1.join(
        tier2,
        (F.trim(j1["_zkey"]) == F.trim(tier2["_t2_mapping"]))
        & (F.trim(j1["destination"]) == F.trim(tier2["_t2_code"]))
        & (F.trim(j1["_ztail"]) == F.lit("")),
        "left",
    )
    return (
        j2.withColumn("update_ket_oktober", F.coalesce(F.col("_t1_ket"), F.col("_t2_ket")))
        .withColumn("zone", F.coalesce(F.col("_t1_zone"), F.col("_t2_zone"), F.lit("Undefined")))
        .drop("_zkey", "_ztail", "_t1_mapping", "_t1_code", "_t1_kab", "_t1_ket", "_t1_zone", "_t2_mapping", "_t2_code", "_t2_ket", "_t2_zone")
    )


def resolve_zone(spark: SparkSession, root: str) -> DataFrame:
    """Zone and remark of every distinct destination area and city."""
    t = Tables(spark, root)
    areas = t.waybill.select("fwd_area_dest", "destination").distinct()
    return with_zone(areas, t.zone_map).select("fwd_area_dest", "destination", "update_ket_oktober", "zone")


def zone_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of waybill rows per destination whose zone is ``Undefined``.

    Resolving each waybill row directly against the (broadcast) zone lookups
    gives the same rows as joining waybills to the distinct-area resolution on
    area and city, without a shuffle of the waybills.
    """
    t = Tables(spark, root)
    rows = with_zone(t.waybill.select("fwd_area_dest", "destination"), t.zone_map)
    agg = rows.groupBy("destination").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("zone") == F.lit("Undefined")).alias("undefined"),
    )
    return agg.withColumn("undefined_share", F.col("undefined") / F.col("rows"))


# --- the SLA mart ----------------------------------------------------------------------------

#: Days of bookings the SLA mart recomputes on each run (today and the 30 before).
SLA_MART_DAYS = 30
#: Columns of the linehaul summary whose names say nothing beside a booking's own.
CARGO_RENAMED = ("legs", "modes", "route")


def mart_bookings(t: Tables, as_of: str = DEFAULT_AS_OF, days: int = SLA_MART_DAYS) -> DataFrame:
    """Bookings of the SLA mart with everything that small lookups say about them, without a shuffle of the waybills.

    A waybill has one row for each different promise: lookup rows that repeat
    do not repeat a booking.  Corporate one-day agreements decide the product
    that promises are made for.
    """
    today = D.local_today(as_of)
    first = today.fromordinal(today.toordinal() - days)
    w = without_test_bookings(t.waybill).filter(D.local_between("stt_booked_at", first, today))
    w = w.select(
        "stt_id", "stt_no", "source", "stt_booked_at", "stt_pod_date", "last_status", "client_code", "client_name",
        "origin", "destination", "origin_district", "destination_district", "fwd_area_origin", "fwd_area_dest",
        "product", "stt_total_amount", "chargeable_weight",
    )
    rows = with_promised_days(with_agreed_product(w, t.corporate_sla), t.district, t.lane_estimate)
    product = F.when(F.col("product") == "Jagopack", "JAGOPACK").otherwise(F.coalesce("product", F.lit("undefined")))
    rows = with_sla_outcome(rows.withColumn("product", product), as_of)
    rows = with_zone(rows, t.zone_map).withColumnRenamed("zone", "update_zona_oktober")
    return with_route_type(rows, t.district)


def with_journeys(bookings: DataFrame, waybill: DataFrame, milestone: DataFrame, cargo_leg: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Complete :func:`mart_bookings`: milestones, legs, the linehaul summary of the waybill number, and labels.

    A number without milestones or cargo keeps its rows; neither adds one but
    for milestones that were exported with different times.
    """
    join = lambda rows, more: rows.join(more.withColumnRenamed("stt_no", "_no"), F.col("stt_no") == F.col("_no"), "left").drop("_no")
    rows = join(bookings.distinct(), with_leg_durations(milestone.distinct()))
    cargo = cargo_summary(waybill, cargo_leg)
    rows = join(rows, cargo.select("stt_no", *[F.col(c).alias(f"cargo_{c}" if c in CARGO_RENAMED else c) for c in cargo.columns if c != "stt_no"]))
    return (
        rows.withColumn("month_booked", D.month_label("stt_booked_at"))
        .withColumn("month_pod", D.month_label("stt_pod_date"))
        .withColumn("route", route_key("origin", "destination"))
        .withColumn("grouping_source", L.channel_group(F.col("source")))
        .withColumn("da_batchdate", D.date_lit(D.utc_today(as_of)))
    )


def sla_mart(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = SLA_MART_DAYS) -> DataFrame:
    """Thirty-day delivery SLA mart: lookups, zone, all milestones, legs, cargo, verdicts, route type.

    Bookings of local today and the ``days`` days before are computed; the
    result replaces the mart's rows by ``stt_no``.
    """
    t = Tables(spark, root)
    return with_journeys(mart_bookings(t, as_of, days), t.waybill, t.milestone, t.cargo_leg, as_of)
