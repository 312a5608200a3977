-- Bookings per UTC day.
SELECT CAST(stt_booked_at AS DATE) AS day, count(*) AS rows FROM waybill GROUP BY 1
