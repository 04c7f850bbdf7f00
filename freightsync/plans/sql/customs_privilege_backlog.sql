-- Whole customs privilege backlog as one batch, then dedup.
WITH batch AS (
    SELECT
        h.TrxNo AS TrxNo,
        h.BookingNo AS BookingNo,
        CASE WHEN rtrim(h.CustomsPrivilege, ' ') <> '' THEN h.CustomsPrivilege END AS CustomsPrivilege,
        CASE WHEN rtrim(h.PaperlessTerminal, ' ') <> '' THEN h.PaperlessTerminal END AS PaperlessTerminal,
        CASE WHEN rtrim(h.ApproveBy, ' ') <> '' THEN h.ApproveBy END AS ApproveBy,
        CASE WHEN h.ApproveDateTime <> TIMESTAMP '1900-01-01 00:00:00' THEN h.ApproveDateTime END AS ApproveDateTime
    FROM sacb1 h
    WHERE h.BookingNo IS NOT NULL
)
, kept0 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY BookingNo ORDER BY TrxNo DESC) AS rn FROM batch
    ) WHERE rn = 1
)
SELECT * FROM kept0
