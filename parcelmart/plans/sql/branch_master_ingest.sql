-- Branch master: spreadsheet rows after the header, row-number column dropped, whole rows distinct.
SELECT DISTINCT cells[2] AS CUSTOMER_BRANCH_CODE, cells[3] AS MOTHER_ACCOUNT, cells[4] AS BRANCH_NAME, cells[5] AS CITY,
       cells[6] AS PIC_NAME, cells[7] AS PIC_PHONE, cells[8] AS EMAIL, cells[9] AS STATUS, cells[10] AS NOTES
FROM branch_grid WHERE row_no > 1
