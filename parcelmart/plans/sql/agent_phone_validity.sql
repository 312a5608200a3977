-- Valid share of repaired recipient phones per drop-off agent.
WITH p1 AS (
  SELECT *, CASE WHEN starts_with(sender_phone, '62808') THEN substring(sender_phone, 4)
         WHEN starts_with(sender_phone, '6208') THEN substring(sender_phone, 3)
         WHEN starts_with(sender_phone, '6262') THEN '0' || substring(sender_phone, 5)
         WHEN starts_with(sender_phone, '6228') THEN '0' || substring(sender_phone, 4)
         WHEN starts_with(sender_phone, '8') THEN '0' || sender_phone
         WHEN starts_with(sender_phone, '2') THEN '0' || substring(sender_phone, 2)
         WHEN starts_with(sender_phone, '00') THEN substring(sender_phone, 2)
         WHEN contains(sender_phone, '-') THEN replace(sender_phone, '-', '')
         WHEN NOT regexp_matches(sender_phone, '^[0-9]') THEN NULL
         ELSE sender_phone END AS s1, CASE WHEN starts_with(recipient_phone, '62808') THEN substring(recipient_phone, 4)
         WHEN starts_with(recipient_phone, '6208') THEN substring(recipient_phone, 3)
         WHEN starts_with(recipient_phone, '6262') THEN '0' || substring(recipient_phone, 5)
         WHEN starts_with(recipient_phone, '6228') THEN '0' || substring(recipient_phone, 4)
         WHEN starts_with(recipient_phone, '8') THEN '0' || recipient_phone
         WHEN starts_with(recipient_phone, '2') THEN '0' || substring(recipient_phone, 2)
         WHEN starts_with(recipient_phone, '00') THEN substring(recipient_phone, 2)
         WHEN contains(recipient_phone, '-') THEN replace(recipient_phone, '-', '')
         WHEN NOT regexp_matches(recipient_phone, '^[0-9]') THEN NULL
         ELSE recipient_phone END AS r1 FROM waybill
), n AS (
  SELECT *, CASE WHEN starts_with(s1, '62') OR starts_with(s1, '65') THEN '0' || substring(s1, 3) ELSE s1 END AS s2, CASE WHEN starts_with(r1, '62') OR starts_with(r1, '65') THEN '0' || substring(r1, 3) ELSE r1 END AS r2 FROM p1
)
SELECT pos_code, count(*) AS waybills, count(*) FILTER (WHERE CASE WHEN starts_with(r2, '08') AND length(r2) BETWEEN 10 AND 13 AND NOT starts_with(substring(r2, 3), '00') AND NOT starts_with(substring(r2, 3), '111111') AND NOT starts_with(substring(r2, 3), '222222') AND NOT starts_with(substring(r2, 3), '444444') AND NOT starts_with(substring(r2, 3), '555555') AND NOT starts_with(substring(r2, 3), '666666') AND NOT starts_with(substring(r2, 3), '777777') AND NOT starts_with(substring(r2, 3), '888888') AND NOT starts_with(substring(r2, 3), '999999') THEN 'TRUE' ELSE 'FALSE' END = 'TRUE') AS valid,
       count(*) FILTER (WHERE recipient_phone IS NULL OR recipient_phone = '') AS missing,
       count(*) FILTER (WHERE CASE WHEN starts_with(r2, '08') AND length(r2) BETWEEN 10 AND 13 AND NOT starts_with(substring(r2, 3), '00') AND NOT starts_with(substring(r2, 3), '111111') AND NOT starts_with(substring(r2, 3), '222222') AND NOT starts_with(substring(r2, 3), '444444') AND NOT starts_with(substring(r2, 3), '555555') AND NOT starts_with(substring(r2, 3), '666666') AND NOT starts_with(substring(r2, 3), '777777') AND NOT starts_with(substring(r2, 3), '888888') AND NOT starts_with(substring(r2, 3), '999999') THEN 'TRUE' ELSE 'FALSE' END = 'TRUE') * 1.0 / count(*) AS valid_share
FROM n GROUP BY 1
