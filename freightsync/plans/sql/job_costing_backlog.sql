-- Costing lines of every job in the job master backlog.
WITH headers AS (
    WITH skipped AS (
        SELECT JobNo FROM jmjm1 ORDER BY JobNo LIMIT 17
    ), batch AS (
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
            h.CreateDateTime AS CreateDateTime
        FROM jmjm1 h
        LEFT JOIN jpnl1 e ON rtrim(h.JobNo, ' ') = rtrim(e.JobNo, ' ')
        WHERE h.JobNo NOT IN (SELECT JobNo FROM skipped)
          AND rtrim(h.StatusCode, ' ') <> 'DEL'
    )
    SELECT *, CAST(row_number() OVER (ORDER BY JobNo, TotalSalesAmt NULLS FIRST, TotalCostAmt NULLS FIRST, TotalPSalesAmt NULLS FIRST, TotalPCostAmt NULLS FIRST, TotalCBM NULLS FIRST, TotalProfitAmt NULLS FIRST, TotalProfitPercent NULLS FIRST, TotalProfitPerCBM NULLS FIRST) AS BIGINT) AS id FROM batch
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
        CASE WHEN rtrim(l.CostVatCode, ' ') <> '' THEN l.CostVatCode END AS CostVatCode
FROM jmjm2 l
WHERE rtrim(l.JobNo, ' ') IN (SELECT rtrim(JobNo, ' ') FROM headers WHERE JobNo IS NOT NULL)
