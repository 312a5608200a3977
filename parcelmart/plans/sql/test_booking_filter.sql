-- Waybills without test bookings.
SELECT * FROM waybill WHERE NOT (lower(created_name) LIKE '%testing%')
