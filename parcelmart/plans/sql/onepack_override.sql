-- Product of each waybill after corporate one-day agreements.
SELECT stt_id, stt_no, product AS booked_product,
       CASE WHEN source = 'CORPORATE' AND EXISTS (SELECT 1 FROM corporate_sla c WHERE c.code_customer = w.client_code
              AND c.sla_edit = 'Onepack' AND c.nama_customer IS NOT NULL) THEN 'ONEPACK' ELSE product END AS product
FROM waybill w
