-- Backlog of each incremental source from an empty target: rows, TrxNo range, distinct first dedup keys.
SELECT 'aeaw1' AS table_name, count(*) AS rows_after_mark, min(TrxNo) AS first_trxno, max(TrxNo) AS last_trxno,
       count(DISTINCT JobNo) AS distinct_keys FROM aeaw1
UNION ALL
SELECT 'sebl1', count(*), min(TrxNo), max(TrxNo), count(DISTINCT JobNo) FROM sebl1
UNION ALL
SELECT 'sacb1', count(*), min(TrxNo), max(TrxNo), count(DISTINCT BookingNo) FROM sacb1 WHERE BookingNo IS NOT NULL
UNION ALL
SELECT 'ivcr1', count(*), min(TrxNo), max(TrxNo), count(DISTINCT RefNo) FROM ivcr1
