-- Report records with the date in the first eight characters of their file name.
WITH r AS (SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name FROM report_line)
SELECT CASE WHEN regexp_full_match(left(file_name, 8), '[0-9]{8}') THEN CAST(try_strptime(left(file_name, 8), '%Y%m%d') AS DATE) END AS file_date,
       file_name, line_no, line
FROM r
