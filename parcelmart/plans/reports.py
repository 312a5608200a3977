"""Ingest of landed CSV reports and of the corporate-branch spreadsheet.

The reports arrive as dated files; each job reads the newest file of its kind,
cleans it and writes it back out for the warehouse loader.  Only the newest
file's path is looked up on the driver (one aggregate value); parsing and
cleaning run on the executors, record by record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.functions.dates import reformat_timestamp
from parcelmart.functions.text import (
    file_date_before_underscore,
    file_date_prefix,
    file_name,
    normalize_headers,
    scrub_control_chars,
    strip_backslashes,
)
from parcelmart.operators.clean import drop_last_per_group
from parcelmart.sources.files import CSV_RECORD_OPTIONS, newest_report_path, parse_header, report_records
from parcelmart.sources.tables import Tables

#: Landing folders of the two report kinds.
BOOKING_REPORT_PREFIX = "landing/booking_report/"
DELIVERY_REPORT_PREFIX = "landing/delivery_status/"

#: Report columns holding times such as ``04-Oct-2021 09:05``.
REPORT_TIME_COLUMNS = ("sttdate", "isspod")

#: Columns kept from the delivery-status report, in order.
DELIVERY_COLUMNS = (
    "created_at", "sttdate", "sttno", "product", "commodity", "laststatus", "isspod", "origin",
    "destination", "fwdareaorigin", "fwdareadest",
)


def _empty(spark: SparkSession, columns: tuple[str, ...]) -> DataFrame:
    schema = ", ".join(f"`{c}` {'date' if c == 'created_at' else 'string'}" for c in columns)
    return spark.createDataFrame([], schema)


def clean_report(records: DataFrame, names: list[str], scrub: bool, drop_trailer: bool) -> DataFrame:
    """Named, cleaned report rows with ``created_at`` first.

    ``names`` are the raw header names; they are normalised (and must stay
    distinct).  ``scrub`` deletes control characters and their escaped forms
    from every value; ``drop_trailer`` removes the file's last record.
    """
    cols = normalize_headers(names)
    rows = drop_last_per_group(records, "file_path", "line_no") if drop_trailer else records
    values = []
    for i, c in enumerate(cols):
        v = F.col(f"_f{i}")
        if scrub:
            v = scrub_control_chars(v)
        if c in REPORT_TIME_COLUMNS:
            v = reformat_timestamp(v)
        values.append(v.alias(c))
    created = file_date_before_underscore(file_name("file_path")).alias("created_at")
    return rows.select(created, *values)


def booking_report(report_line: DataFrame) -> DataFrame | None:
    """The newest booking report, scrubbed and renamed; its trailer record is kept."""
    path = newest_report_path(report_line, BOOKING_REPORT_PREFIX)
    if path is None:
        return None
    records, names = report_records(report_line, path)
    return clean_report(records, names, scrub=True, drop_trailer=False)


def booking_report_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean the newest landed booking report.

    :func:`parcelmart.sources.files.write_fanout` writes it to both dated locations.
    """
    out = booking_report(Tables(spark, root).report_line)
    if out is None:
        return _empty(spark, ("created_at", "bookingid", "sttno", "sttdate", "client", "product", "amount", "remarks", "isspod", "pieces", "origin", "destination"))
    return out


def delivery_report(report_line: DataFrame) -> DataFrame | None:
    """The newest delivery-status report without its trailer, cut to :data:`DELIVERY_COLUMNS`."""
    path = newest_report_path(report_line, DELIVERY_REPORT_PREFIX)
    if path is None:
        return None
    records, names = report_records(report_line, path)
    return clean_report(records, names, scrub=False, drop_trailer=True).select(*DELIVERY_COLUMNS)


def delivery_report_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean the newest landed delivery-status report.

    :func:`report_date_folder` names the folder it is exported to.
    """
    out = delivery_report(Tables(spark, root).report_line)
    return _empty(spark, DELIVERY_COLUMNS) if out is None else out


def parsed_reports(lines: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """Records of many landed reports, without headers and trailers, and the field names per header text.

    All files are parsed in one pass: ``_r`` holds the fields by position and
    ``_header`` the header of the record's own file.  Only the distinct header
    texts, one per report layout, reach the driver.
    """
    first = F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header")
    files = lines.groupBy("file_path").agg(first, F.max("line_no").alias("_last"))
    seen = files.filter(F.col("_header").isNotNull()).groupBy("_header").agg(F.min("file_path").alias("p")).orderBy("p").collect()
    headers = {r["_header"]: parse_header(r["_header"]) for r in seen}
    schema = ", ".join(f"_f{i} string" for i in range(max(map(len, headers.values()), default=1)))
    records = lines.join(files, "file_path").filter((F.col("line_no") > 1) & (F.col("line_no") < F.col("_last")))
    return records.select("file_path", "line_no", "_header", F.from_csv("line", schema, CSV_RECORD_OPTIONS).alias("_r")), headers


def field(headers: dict[str, list[str]], name: str) -> Column:
    """The field that a record's own header calls ``name``; NULL where it has none."""
    found = [F.when(F.col("_header") == h, F.col(f"_r._f{names.index(name)}")) for h, names in headers.items() if name in names]
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def merge_report_parts(report_line: DataFrame, prefix: str = BOOKING_REPORT_PREFIX) -> DataFrame | None:
    """The ``_part<N>`` files of the newest day that has any, appended by column name without their trailers.

    Backslashes are removed from ``Booking ID`` before control characters are
    scrubbed from every value; headers keep their landed names.
    """
    parts = report_line.filter(F.col("file_path").startswith(prefix) & F.col("file_path").rlike(r"_part[0-9]+\.csv\z"))
    folder = F.regexp_extract("file_path", r"(?s)\A(.*)/", 1)
    newest = parts.agg(F.max(folder)).first()[0]
    if newest is None:
        return None
    records, headers = parsed_reports(parts.filter(folder == F.lit(newest)))
    names = dict.fromkeys(n for own in headers.values() for n in own)
    values = {n: field(headers, n) for n in names}
    return records.select(*[scrub_control_chars(strip_backslashes(v) if n == "Booking ID" else v).alias(n) for n, v in values.items()])


def latest_delivery_status(report_line: DataFrame) -> DataFrame:
    """Each waybill's newest row over all delivery reports, and how many rows report it.

    Every report is cleaned like the newest one.  The row comes whole from the
    greatest file path, there from the last record.
    """
    records, raw = parsed_reports(report_line.filter(F.col("file_path").startswith(DELIVERY_REPORT_PREFIX)))
    headers = {h: normalize_headers(names) for h, names in raw.items()}
    values = {c: field(headers, c) for c in DELIVERY_COLUMNS[1:]}
    values = {c: reformat_timestamp(v) if c in REPORT_TIME_COLUMNS else v for c, v in values.items()}
    created = file_date_before_underscore(file_name("file_path")).alias("created_at")
    rows = records.select("file_path", "line_no", created, *[v.alias(c) for c, v in values.items()]).filter(F.trim("sttno") != "")
    newest = rows.groupBy("sttno").agg(F.max(F.struct("file_path", "line_no", *[c for c in DELIVERY_COLUMNS if c != "sttno"])).alias("r"), F.count(F.lit(1)).alias("reports"))
    return newest.select(*[F.col("sttno" if c == "sttno" else f"r.{c}").alias(c) for c in DELIVERY_COLUMNS], "reports")


def delivery_report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Latest reported delivery status of every waybill, for days that the daily ingest missed."""
    return latest_delivery_status(Tables(spark, root).report_line)


def report_date_folder(path: str) -> str:
    """The ``yyyy-MM-dd`` folder a landed report sits in."""
    parts = path.split("/")
    return parts[-2] if len(parts) >= 2 else ""


def land_by_file_date(spark: SparkSession, root: str) -> DataFrame:
    """Every report record with the date written in its file name.

    :func:`parcelmart.sources.files.write_partitioned_parquet` stores it by
    ``file_date``, replacing only the dates present.
    """
    rl = Tables(spark, root).report_line
    name = file_name("file_path")
    return rl.select(file_date_prefix(name).alias("file_date"), name.alias("file_name"), "line_no", "line")


def promote_header(grid: DataFrame) -> DataFrame:
    """Spreadsheet rows named by row 1; short rows pad with NULL.

    Only the header row (one row) reaches the driver.
    """
    head = grid.filter(F.col("row_no") == F.lit(1)).select("cells").first()
    names = list(head["cells"]) if head else []
    body = grid.filter(F.col("row_no") > F.lit(1))
    return body.select(*[F.get(F.col("cells"), i).alias(n) for i, n in enumerate(names)])


#: Spreadsheet column that only numbers the rows.
ROW_NUMBER_HEADER = "NO."


def branch_master(grid: DataFrame) -> DataFrame:
    """Branch master rows: the row-number column dropped, then whole rows de-duplicated."""
    named = promote_header(grid)
    keep = [c for c in named.columns if c != ROW_NUMBER_HEADER]
    return named.select(*[F.col(f"`{c}`") for c in keep]).distinct()


def branch_master_ingest(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated corporate-branch master table from the fetched spreadsheet."""
    return branch_master(Tables(spark, root).branch_grid)


def merge_booking_report_parts(spark: SparkSession, root: str) -> DataFrame:
    """The newest day's split booking-report parts as one report, trailers removed."""
    out = merge_report_parts(Tables(spark, root).report_line, BOOKING_REPORT_PREFIX)
    if out is None:
        return spark.createDataFrame([], "`Booking ID` string")
    return out
