-- Daily counts of waybill vs milestone vs ledger, from 2021-09-01 to 2021-11-15.
WITH days AS (
  SELECT DISTINCT CAST(stt_booked_at AS DATE) AS day FROM waybill
  WHERE CAST(stt_booked_at AS DATE) BETWEEN DATE '2021-09-01' AND DATE '2021-11-15'
),
b AS (SELECT CAST(stt_booked_at AS DATE) AS day, count(*) AS n FROM waybill GROUP BY 1),
sb AS (SELECT CAST(bkd AS DATE) AS day, count(*) AS n FROM milestone GROUP BY 1),
dl AS (SELECT CAST(stt_pod_date AS DATE) AS day, count(*) AS n FROM waybill GROUP BY 1),
sd AS (SELECT CAST(pod AS DATE) AS day, count(*) AS n FROM milestone GROUP BY 1),
lb AS (SELECT CAST(pg_trx_created_at AS DATE) AS day, count(*) AS n FROM ledger_entry WHERE pg_trx_type = 'booking' GROUP BY 1)
SELECT days.day, b.n AS booked, sb.n AS snap_booked, b.n - sb.n AS diff_booked,
       dl.n AS delivered, sd.n AS snap_delivered, dl.n - sd.n AS diff_delivered,
       lb.n AS ledger_bookings, b.n - lb.n AS diff_ledger
FROM days LEFT JOIN b USING (day) LEFT JOIN sb USING (day) LEFT JOIN dl USING (day)
     LEFT JOIN sd USING (day) LEFT JOIN lb USING (day)
ORDER BY days.day DESC
