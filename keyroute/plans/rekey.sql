-- Enriched records re-keyed by their product id.
SELECT value.product_id AS key, key AS old_key, value, "partition", "offset", "timestamp"
FROM enriched_log WHERE value IS NOT NULL
