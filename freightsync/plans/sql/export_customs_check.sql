WITH bookings AS (
    SELECT 'air' AS mode, rtrim(BookingNo, ' ') AS booking_no, TrxNo,
           (SELECT min(nullif(CSFlightDate, TIMESTAMP '1900-01-01')) FROM aecs1 c
            WHERE rtrim(c.AwbNo, ' ') = rtrim(a.AwbNo, ' ') AND rtrim(c.AwbNo, ' ') <> '') AS departs
    FROM aeaw1 a
    UNION ALL
    SELECT 'sea', rtrim(BookingNo, ' '), TrxNo, nullif(EtdDate, TIMESTAMP '1900-01-01') FROM sebl1
), latest AS (
    SELECT * FROM bookings WHERE booking_no <> ''
    QUALIFY row_number() OVER (PARTITION BY mode, booking_no ORDER BY TrxNo DESC) = 1
), approvals AS (
    SELECT rtrim(BookingNo, ' ') AS booking_no, count(*) AS approvals,
           min(nullif(ApproveDateTime, TIMESTAMP '1900-01-01')) AS first_approved, max(TrxNo) AS last_trxno
    FROM sacb1 GROUP BY 1
)
SELECT mode, b.booking_no, b.TrxNo, departs, coalesce(approvals, 0) AS approvals, first_approved,
       CASE WHEN rtrim(s.CustomsPrivilege, ' ') <> '' THEN s.CustomsPrivilege END AS customs_privilege,
       CASE WHEN approvals IS NULL THEN 'missing'
            WHEN departs IS NULL OR first_approved IS NULL THEN 'undated'
            WHEN CAST(first_approved AS DATE) > CAST(departs AS DATE) THEN 'late'
            ELSE 'in time' END AS status
FROM latest b LEFT JOIN approvals a ON a.booking_no = b.booking_no LEFT JOIN sacb1 s ON s.TrxNo = a.last_trxno
