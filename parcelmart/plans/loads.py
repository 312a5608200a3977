"""Jobs that write: each computes one batch, applies it to its target table and exports it.

``target`` is the stored table as it is (None on the first run).  Parquet has no
row-level changes, so the new table is written to ``table_path``, a new location;
the caller switches readers over to it.  Exports are headered ``;`` files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelmart.operators.merge import replace_by_key
from parcelmart.plans import contacts, ledger, logistics, pieces, reports, tracking
from parcelmart.sources import files
from parcelmart.sources.keyed import KeyedTable
from parcelmart.sources.tables import Tables


def store(table: DataFrame, table_path: str) -> DataFrame:
    """Write a new table (never over an existing one) and read it back."""
    table.write.parquet(table_path)
    return table.sparkSession.read.schema(table.schema).parquet(table_path)


def replaced(target: DataFrame | None, batch: DataFrame, key: str, table_path: str) -> DataFrame:
    """Store ``target`` with the rows of the batch's keys replaced by the batch."""
    return store(batch if target is None else replace_by_key(target, batch, key), table_path)


def load_stuck_shipments(spark: SparkSession, root: str, target: DataFrame | None, table_path: str, export_path: str) -> DataFrame:
    table = replaced(target, logistics.stuck_shipments(spark, root), "stt_no", table_path)
    files.export_single_file(table, export_path)
    return table


def export_ticket_queue(spark: SparkSession, root: str, export_path: str) -> None:
    files.export_single_file(logistics.stuck_ticket_queue(spark, root), export_path)


def load_sla_mart(spark: SparkSession, root: str, target: DataFrame | None, table_path: str) -> DataFrame:
    return replaced(target, logistics.sla_mart(spark, root), "stt_no", table_path)


def load_waybill_pieces(spark: SparkSession, root: str, target: DataFrame | None, table_path: str) -> DataFrame:
    return replaced(target, pieces.waybill_piece_mart(spark, root), "stt_id", table_path)


def load_piece_history(spark: SparkSession, root: str, target: DataFrame | None, table_path: str, quarantine_path: str) -> None:
    """Typed rows go to the table, clustered by piece; rows that fail a cast go to the quarantine."""
    table, bad = pieces.load_piece_history(target, Tables(spark, root).piece_history_raw)
    store(bad, quarantine_path)
    files.materialize(table, table_path, "stt_piece_id")


def load_payment_latest(spark: SparkSession, root: str, target: DataFrame | None, table_path: str, export_path: str) -> DataFrame:
    """Replace all rows of touched waybills, then export the whole table."""
    entries = Tables(spark, root).ledger_entry
    table = ledger.payment_latest(spark, root) if target is None else ledger.refresh_latest_table(target, entries)
    table = store(table, table_path)
    files.export_single_file(table, export_path)
    return table


def refresh_payment_latest(batch: DataFrame, history: KeyedTable, latest: KeyedTable) -> tuple[KeyedTable, KeyedTable]:
    """Add new ledger entries to the history and recompute the latest entries of their waybills.

    Both tables are keyed by ``pg_trx_stt_no``.  The history is read only where
    it can hold one of the batch's waybills, and the table of latest entries is
    written only there.  Returns both tables.
    """
    touched = batch.select("pg_trx_stt_no").dropna().distinct()
    history = history.append(batch)
    entries = ledger.latest_entries(history.rows_of(touched))
    return history, latest.replace(entries, delete_keys=touched)


def load_payment_wide(spark: SparkSession, root: str, target: DataFrame | None, table_path: str) -> DataFrame:
    return replaced(target, ledger.payment_wide(spark, root), "pg_trx_stt_no", table_path)


def export_payment_pivot(spark: SparkSession, root: str, export_path: str) -> None:
    files.export_single_file(ledger.payment_pivot(spark, root), export_path)


def load_clean_phones(spark: SparkSession, root: str, table_path: str, export_path: str) -> DataFrame:
    """The waybill table with repaired phones, and the phones with their validity as an export."""
    files.export_single_file(contacts.clean_phones(spark, root), export_path)
    return store(contacts.rewrite_phones(Tables(spark, root).waybill), table_path)


def load_pos_report(spark: SparkSession, root: str, target: DataFrame | None, table_path: str, export_path: str) -> DataFrame:
    """Replace by waybill, refresh every agent phone, and export one folder per batch date."""
    batch = contacts.pos_report(spark, root)
    table = store(contacts.update_pos_report(batch.limit(0) if target is None else target, batch, Tables(spark, root).agent_contact), table_path)
    files.export_partitioned(table, export_path, "da_batchdate")
    return table


def export_booking_report(spark: SparkSession, root: str, export_paths: Sequence[str]) -> None:
    """Write the newest booking report to all its dated locations."""
    files.write_fanout(reports.booking_report_ingest(spark, root).repartition(1), export_paths, ";")


def export_merged_booking_report(spark: SparkSession, root: str, export_path: str) -> None:
    """Write the newest day's booking report, put together from its parts."""
    files.write_delimited(reports.merge_booking_report_parts(spark, root), export_path, ";")


def export_delivery_report(spark: SparkSession, root: str, export_root: str) -> str | None:
    """Write the newest delivery report under its date folder; returns that folder."""
    path = files.newest_report_path(Tables(spark, root).report_line, reports.DELIVERY_REPORT_PREFIX)
    if path is None:
        return None
    out = f"{export_root.rstrip('/')}/{reports.report_date_folder(path)}"
    files.export_single_file(reports.delivery_report_ingest(spark, root), out)
    return out


def export_branch_master(spark: SparkSession, root: str, export_path: str) -> None:
    files.export_single_file(reports.branch_master_ingest(spark, root), export_path, ",")


def export_tracking_backfill(spark: SparkSession, root: str, export_path: str) -> None:
    """Numbered files, each with all rows of two requested keys."""
    files.write_key_batches(tracking.tracking_backfill(spark, root), "requested_key", export_path)


def sync_waybill_status(spark: SparkSession, root: str, table_path: str) -> DataFrame:
    """The waybill table brought up to date from re-checked tracking replies."""
    t = Tables(spark, root)
    return store(tracking.with_tracked_status(t.waybill, t.tracking_recheck).drop("changed"), table_path)
