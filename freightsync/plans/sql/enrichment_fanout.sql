-- Header rows matching two or more enrichment rows (keys compared without trailing spaces).
WITH jp AS (SELECT rtrim(JobNo, ' ') AS k, count(*) AS m FROM jpnl1 GROUP BY 1 HAVING count(*) >= 2),
     cs AS (SELECT rtrim(AwbNo, ' ') AS k, count(*) AS m FROM aecs1 GROUP BY 1 HAVING count(*) >= 2),
     bk AS (SELECT rtrim(BookingNo, ' ') AS k, count(*) AS m FROM sebk1 GROUP BY 1 HAVING count(*) >= 2)
SELECT 'jpnl1' AS join_name, h.JobNo AS header_key, h.JobNo AS key_value, jp.m AS matches
FROM jmjm1 h JOIN jp ON rtrim(h.JobNo, ' ') = jp.k
UNION ALL
SELECT 'aecs1', CAST(h.TrxNo AS VARCHAR), h.AwbNo, cs.m FROM aeaw1 h JOIN cs ON rtrim(h.AwbNo, ' ') = cs.k
UNION ALL
SELECT 'sebk1', CAST(h.TrxNo AS VARCHAR), h.BookingNo, bk.m FROM sebl1 h JOIN bk ON rtrim(h.BookingNo, ' ') = bk.k
