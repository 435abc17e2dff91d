WITH requests AS (
    SELECT DISTINCT seq, event_ts, sku,
           struct_pack(product_name, category := upper(category), unit_price, shelf_life_months,
                       seasonality := upper(seasonality)) AS details
    FROM catalog_requests
    WHERE op = 'UPSERT' AND length(sku) <= 50 AND length(product_name) <= 200
      AND unit_price IS NOT NULL
      AND lower(category) IN ('ac_unit', 'air_purifier', 'filter', 'thermostat')
      AND coalesce(lower(seasonality) IN ('summer', 'winter', 'year_round'), true)
), creators AS (
    SELECT * FROM requests
    WHERE lower(sku) NOT IN (SELECT lower(sku) FROM products)
    QUALIFY row_number() OVER (PARTITION BY lower(sku) ORDER BY seq) = 1
), catalogue AS (
    SELECT product_id, sku, created_at, updated_at,
           struct_pack(product_name, category, unit_price, shelf_life_months, seasonality)
               AS details
    FROM products
    UNION ALL
    SELECT (SELECT coalesce(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY seq),
           sku, event_ts, event_ts, details
    FROM creators
), versions AS (
    SELECT *
    FROM (SELECT NULL::BIGINT AS seq, * FROM catalogue
          UNION ALL
          SELECT seq, product_id, c.sku, created_at, event_ts, r.details
          FROM catalogue c JOIN requests r ON lower(r.sku) = lower(c.sku))
    QUALIFY details IS DISTINCT FROM
            lag(details) OVER (PARTITION BY product_id ORDER BY seq NULLS FIRST)
)
SELECT product_id, sku, details.*,
       created_at::TIMESTAMP AS created_at, updated_at::TIMESTAMP AS updated_at
FROM versions
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC NULLS LAST) = 1
