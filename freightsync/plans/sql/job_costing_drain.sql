-- Costing lines each run of the job master drain brings.
WITH headers AS (
    WITH RECURSIVE jobs AS (
        SELECT *, row_number() OVER (ORDER BY JobNo) AS p FROM jmjm1
    ), joined AS (
        SELECT
        h.JobNo AS JobNo,
                coalesce(h.JobType, '') AS JobType,
                coalesce(h.JobDate, TIMESTAMP '1900-01-01 00:00:00') AS JobDate,
                coalesce(h.ShipmentType, '') AS ShipmentType,
                CAST(coalesce(e.TotalSalesAmt, 0) AS DECIMAL(13,2)) AS TotalSalesAmt,
                CAST(coalesce(e.TotalCostAmt, 0) AS DECIMAL(13,2)) AS TotalCostAmt,
                CAST(coalesce(e.TotalPSalesAmt, 0) AS DECIMAL(13,2)) AS TotalPSalesAmt,
                CAST(coalesce(e.TotalPCostAmt, 0) AS DECIMAL(13,2)) AS TotalPCostAmt,
                CAST(coalesce(e.TotalCBM, 0) AS DECIMAL(13,2)) AS TotalCBM,
                CAST(coalesce(e.TotalProfitAmt, 0) AS DECIMAL(13,2)) AS TotalProfitAmt,
                CAST(coalesce(e.TotalProfitPercent, 0) AS DECIMAL(13,2)) AS TotalProfitPercent,
                CAST(coalesce(e.TotalProfitPerCBM, 0) AS DECIMAL(13,2)) AS TotalProfitPerCBM,
                h.CreateDateTime AS CreateDateTime,
            h.p AS p
        FROM jobs h
        LEFT JOIN jpnl1 e ON rtrim(h.JobNo, ' ') = rtrim(e.JobNo, ' ')
        WHERE rtrim(h.StatusCode, ' ') <> 'DEL'
    ), runs(run, m) AS (
        SELECT 1, 0
        UNION ALL
        SELECT run + 1, m + least(10, (SELECT count(*) FROM joined WHERE p > runs.m + 17))
        FROM runs WHERE EXISTS (SELECT 1 FROM joined WHERE p > runs.m + 17)
    ), ranked AS (
        SELECT j.*, r.run, r.m, row_number() OVER (PARTITION BY r.run ORDER BY JobNo, TotalSalesAmt NULLS FIRST, TotalCostAmt NULLS FIRST, TotalPSalesAmt NULLS FIRST, TotalPCostAmt NULLS FIRST, TotalCBM NULLS FIRST, TotalProfitAmt NULLS FIRST, TotalProfitPercent NULLS FIRST, TotalProfitPerCBM NULLS FIRST) AS rk
        FROM runs r JOIN joined j ON j.p > r.m + 17
    )
    SELECT JobNo, JobType, JobDate, ShipmentType, TotalSalesAmt, TotalCostAmt, TotalPSalesAmt, TotalPCostAmt, TotalCBM, TotalProfitAmt, TotalProfitPercent, TotalProfitPerCBM, CreateDateTime, CAST(m + rk AS BIGINT) AS id, CAST(run AS INTEGER) AS run
    FROM ranked WHERE rk <= 10
), pairs AS (
    SELECT DISTINCT run, rtrim(JobNo, ' ') AS pk FROM headers WHERE JobNo IS NOT NULL
)
SELECT
        l.JobNo AS JobNo,
        l.LineItemNo AS LineItemNo,
        l.ItemCode AS ItemCode,
        CASE WHEN rtrim(l.Description, ' ') <> '' THEN l.Description END AS Description,
        CASE WHEN rtrim(l.CustomerName, ' ') <> '' THEN l.CustomerName END AS CustomerName,
        CASE WHEN rtrim(l.CostAccCode, ' ') <> '' THEN l.CostAccCode END AS CostAccCode,
        CAST(coalesce(l.CostAmt, 0) AS DECIMAL(13,2)) AS CostAmt,
        CASE WHEN rtrim(l.CostCurrCode, ' ') <> '' THEN l.CostCurrCode END AS CostCurrCode,
        CASE WHEN rtrim(l.CostVatCode, ' ') <> '' THEN l.CostVatCode END AS CostVatCode,
        p.run AS run
FROM jmjm2 l JOIN pairs p ON rtrim(l.JobNo, ' ') = p.pk
