WITH batches AS (SELECT *, NULL::BIGINT AS since FROM inventory)
SELECT * FROM ${played_updates}
