-- First, middle and last mile in calendar days per milestone row.
SELECT stt_no,
       CAST(date_diff('day', CAST(bkd AS DATE), CAST(sti AS DATE)) AS INTEGER) AS first_mile,
       CAST(date_diff('day', CAST(sti AS DATE), CAST(sti_dest AS DATE)) AS INTEGER) AS middle_mile,
       CAST(date_diff('day', CAST(sti_dest AS DATE), CAST(pod AS DATE)) AS INTEGER) AS last_mile
FROM milestone
