-- One row per readable record and declared column, with its value and what is wrong with it.
-- A rule is written: column, type, flags (r required, d defaulted, u unique), length or list.
WITH rules(target_table, definitions) AS (VALUES
    ('products', [
        'product_id BIGINT ru', 'sku TEXT ru 50', 'product_name TEXT r 200',
        'category LIST r ac_unit,air_purifier,filter,thermostat', 'sub_category TEXT - 100',
        'unit_price DECIMAL r 8', 'weight_kg DECIMAL - 6', 'shelf_life_months INT',
        'seasonality LIST d summer,winter,year_round', 'created_at TIME', 'updated_at TIME']),
    ('inventory', [
        'inventory_id BIGINT ru', 'product_id BIGINT r', 'batch_number TEXT r 50',
        'manufacturing_date DATE r', 'expiry_date DATE', 'quantity INT rd', 'reserved_quantity INT',
        'warehouse_location TEXT r 50', 'received_date DATE r', 'last_physical_count DATE',
        'status LIST d available,reserved,expired,damaged,sold',
        'created_at TIME', 'updated_at TIME']),
    ('stock_ledger', [
        'transaction_id BIGINT ru', 'product_id BIGINT r', 'inventory_id BIGINT r',
        'transaction_type LIST r received,sold,reserved,returned,adjusted,expired,damaged',
        'quantity INT r', 'reference_number TEXT - 100', 'performed_by TEXT r 100',
        'created_at TIME']),
    ('reorder_points', [
        'product_id BIGINT ru', 'reorder_id BIGINT ru', 'min_stock INT r', 'max_stock INT r',
        'reorder_point INT r', 'seasonal_multiplier DECIMAL - 1', 'lead_time_days INT',
        'last_review_date DATE']),
    ('alerts', [
        'alert_id BIGINT ru', 'product_id BIGINT r',
        'alert_type LIST r low_stock,expiry,discrepancy,overstock,fifo_warning',
        'severity LIST r info,warning,critical', 'message TEXT r', 'is_resolved FLAG',
        'resolved_at TIME', 'resolved_by TEXT - 100', 'created_at TIME'])
), declared AS (
    SELECT target_table, parts[1] AS column_name, parts[2] AS kind,
           coalesce(parts[3], '') AS flags, parts[4] AS bound
    FROM (SELECT target_table, string_split(unnest(definitions), ' ') AS parts FROM rules)
), objects AS (
    SELECT record_id, target_table, if(json_valid(payload), payload, NULL)::JSON AS body
    FROM import_records
), cells AS (
    SELECT record_id, declared.*, list_contains(json_keys(body), column_name) AS is_given,
           json_extract_string(body, column_name) AS written
    FROM objects JOIN declared USING (target_table)
    WHERE json_type(body) = 'OBJECT'
), formed AS (
    SELECT *, CASE
        WHEN kind IN ('BIGINT', 'INT') THEN written SIMILAR TO '-?\d+'
        WHEN kind = 'DECIMAL' THEN written SIMILAR TO '-?\d+(\.\d+)?'
        WHEN kind = 'DATE' THEN written SIMILAR TO '\d{4}-\d\d-\d\d'
                                AND try_cast(written AS DATE) IS NOT NULL
        WHEN kind = 'TIME' THEN written SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d'
                                AND try_cast(written AS TIMESTAMP) IS NOT NULL
        WHEN kind = 'FLAG' THEN written IN ('true', 'false')
        ELSE true END AS is_formed
    FROM cells
)
SELECT record_id, target_table, column_name, is_given, contains(flags, 'u') AS is_unique,
       CASE WHEN NOT contains(flags, 'r') OR written IS NOT NULL THEN NULL
            WHEN is_given THEN 'EXPLICIT_NULL'
            WHEN NOT contains(flags, 'd') THEN 'OMITTED' END AS absence,
       CASE WHEN written IS NULL THEN NULL
            WHEN NOT is_formed THEN 'FORM'
            WHEN kind = 'BIGINT' AND try_cast(written AS BIGINT) IS NULL THEN 'RANGE'
            WHEN kind = 'INT' AND try_cast(written AS INTEGER) IS NULL THEN 'RANGE'
            WHEN kind = 'DECIMAL' AND coalesce(
                abs(try_cast(written AS DECIMAL(18, 2))) >= 10 ** try_cast(bound AS INTEGER), true)
                THEN 'RANGE'
            WHEN kind = 'TEXT' AND length(written) > try_cast(bound AS INTEGER) THEN 'LENGTH'
            WHEN kind = 'LIST' AND lower(written) NOT IN string_split(bound, ',') THEN 'UNLISTED'
       END AS problem,
       if(problem IN ('FORM', 'RANGE'), NULL, written) AS content,
       if(kind = 'BIGINT', try_cast(content AS BIGINT)::VARCHAR, lower(content)) AS identity
FROM formed
