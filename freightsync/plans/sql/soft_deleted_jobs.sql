-- Jobs the job master load drops: NULL status or 'DEL' before trailing spaces (case kept).
SELECT JobNo, StatusCode FROM jmjm1 WHERE StatusCode IS NULL OR rtrim(StatusCode, ' ') = 'DEL'
