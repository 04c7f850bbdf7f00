-- Detail lines whose parent key is blank or matches no parent row, per detail table.
SELECT 'jmjm2' AS detail_table, count(*) AS lines,
       count(*) FILTER (WHERE JobNo IS NULL OR rtrim(JobNo, ' ') = '' OR rtrim(JobNo, ' ') NOT IN (SELECT rtrim(JobNo, ' ') FROM jmjm1 WHERE JobNo IS NOT NULL)) AS orphan_lines,
       count(DISTINCT rtrim(JobNo, ' ')) FILTER (WHERE rtrim(JobNo, ' ') <> '' AND rtrim(JobNo, ' ') NOT IN (SELECT rtrim(JobNo, ' ') FROM jmjm1 WHERE JobNo IS NOT NULL)) AS orphan_keys
FROM jmjm2
UNION ALL
SELECT 'aeaw2' AS detail_table, count(*) AS lines,
       count(*) FILTER (WHERE AwbNo IS NULL OR rtrim(AwbNo, ' ') = '' OR rtrim(AwbNo, ' ') NOT IN (SELECT rtrim(AwbNo, ' ') FROM aeaw1 WHERE AwbNo IS NOT NULL)) AS orphan_lines,
       count(DISTINCT rtrim(AwbNo, ' ')) FILTER (WHERE rtrim(AwbNo, ' ') <> '' AND rtrim(AwbNo, ' ') NOT IN (SELECT rtrim(AwbNo, ' ') FROM aeaw1 WHERE AwbNo IS NOT NULL)) AS orphan_keys
FROM aeaw2
UNION ALL
SELECT 'sebl2' AS detail_table, count(*) AS lines,
       count(*) FILTER (WHERE BlNo IS NULL OR rtrim(BlNo, ' ') = '' OR rtrim(BlNo, ' ') NOT IN (SELECT rtrim(BlNo, ' ') FROM sebl1 WHERE BlNo IS NOT NULL)) AS orphan_lines,
       count(DISTINCT rtrim(BlNo, ' ')) FILTER (WHERE rtrim(BlNo, ' ') <> '' AND rtrim(BlNo, ' ') NOT IN (SELECT rtrim(BlNo, ' ') FROM sebl1 WHERE BlNo IS NOT NULL)) AS orphan_keys
FROM sebl2
UNION ALL
SELECT 'ivcr2', count(*),
       count(*) FILTER (WHERE TrxNo IS NULL OR TrxNo NOT IN (SELECT TrxNo FROM ivcr1 WHERE TrxNo IS NOT NULL)),
       count(DISTINCT TrxNo) FILTER (WHERE TrxNo NOT IN (SELECT TrxNo FROM ivcr1 WHERE TrxNo IS NOT NULL))
FROM ivcr2
