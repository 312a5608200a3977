-- Ledger entries whose waybill number matches no waybill.
SELECT * FROM ledger_entry l
WHERE l.pg_trx_stt_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM waybill w WHERE w.stt_no = l.pg_trx_stt_no)
