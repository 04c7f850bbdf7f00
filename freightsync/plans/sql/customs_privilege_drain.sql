-- Customs privilege replica after repeating the 10-row load from empty, last approval per booking within each run.
WITH numbered AS (
    SELECT
        h.TrxNo AS TrxNo,
        h.BookingNo AS BookingNo,
        CASE WHEN rtrim(h.CustomsPrivilege, ' ') <> '' THEN h.CustomsPrivilege END AS CustomsPrivilege,
        CASE WHEN rtrim(h.PaperlessTerminal, ' ') <> '' THEN h.PaperlessTerminal END AS PaperlessTerminal,
        CASE WHEN rtrim(h.ApproveBy, ' ') <> '' THEN h.ApproveBy END AS ApproveBy,
        CASE WHEN h.ApproveDateTime <> TIMESTAMP '1900-01-01 00:00:00' THEN h.ApproveDateTime END AS ApproveDateTime,
        CAST((row_number() OVER (ORDER BY h.TrxNo) - 1) // 10 + 1 AS INTEGER) AS run
    FROM sacb1 h
    WHERE h.BookingNo IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run, BookingNo ORDER BY TrxNo DESC) AS rn FROM numbered
) WHERE rn = 1
