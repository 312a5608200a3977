-- Booking source grouped into marketplace, corporate or retail.
SELECT stt_id, source,
       CASE WHEN source IN ('BUKALAPAK', 'TOKOPEDIA') THEN 'MARKETPLACE' WHEN source = 'CORPORATE' THEN 'CORPORATE' ELSE 'RETAIL' END AS channel_group
FROM waybill
