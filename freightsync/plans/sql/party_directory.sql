WITH named AS (
    SELECT 'customer' AS role, CustomerName AS name FROM jmjm2
    UNION ALL SELECT unnest(['customer', 'consignee', 'shipper', 'agent']),
        unnest([CustomerName, ConsigneeName, ShipperName, DeliveryAgentName]) FROM aeaw1
    UNION ALL SELECT unnest(['customer', 'consignee', 'shipper', 'agent']),
        unnest([CustomerName, ConsigneeName, ShipperName, DeliveryAgentName]) FROM aiaw1
    UNION ALL SELECT unnest(['customer', 'consignee', 'shipper', 'agent']),
        unnest([CustomerName, ConsigneeName, ShipperName, DeliveryAgentName]) FROM sebl1
    UNION ALL SELECT 'customer', BookingCustomerName FROM sebk1
    UNION ALL SELECT unnest(['customer', 'consignee', 'notify']), unnest([CustomerName, ConsigneeName, NotifyName]) FROM sibl1
    UNION ALL SELECT 'customer', CustomerName FROM ivcr1
    UNION ALL SELECT 'vendor', VendorName FROM plvx1
),
keyed AS (
    SELECT regexp_replace(lower(name), '[^\p{L}\p{M}\p{N}]', '', 'g') AS party_key, role, name FROM named WHERE name IS NOT NULL
),
usual AS (
    SELECT party_key, name, row_number() OVER (PARTITION BY party_key ORDER BY count(*) DESC, name) AS nth
    FROM keyed GROUP BY party_key, name
)
SELECT
    party_key,
    usual.name,
    count(DISTINCT keyed.name) AS spellings,
    count(*) FILTER (role = 'customer') AS customer,
    count(*) FILTER (role = 'consignee') AS consignee,
    count(*) FILTER (role = 'shipper') AS shipper,
    count(*) FILTER (role = 'agent') AS agent,
    count(*) FILTER (role = 'notify') AS notify,
    count(*) FILTER (role = 'vendor') AS vendor
FROM keyed JOIN usual USING (party_key)
WHERE party_key != '' AND nth = 1
GROUP BY party_key, usual.name
