-- Ten busiest lanes per booking month.
WITH c AS (
  SELECT strftime(stt_booked_at, '%Y-%m') AS month, origin || '-' || destination AS lane, count(*) AS waybills
  FROM waybill WHERE destination IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY waybills DESC, lane ASC) AS INTEGER) AS rank, lane, waybills FROM c
)
SELECT * FROM r WHERE rank <= 10
