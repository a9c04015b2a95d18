-- The payloads' cells as cases for the registered models. A cell that isn't a number has no value.
-- uses: routed_requests
WITH sent AS (SELECT request_id, document, unnest(json_keys(document)) AS feature FROM routed_requests),
objects AS (SELECT request_id, feature, document -> ('$."' || feature || '"') AS cells FROM sent),
keyed AS (SELECT *, unnest(json_keys(cells)) AS row_key FROM objects)
SELECT {'request_id': request_id, 'row_no': try_cast(row_key AS INTEGER)} AS id, feature,
    CASE WHEN json_type(cell) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN cell::DOUBLE END AS value
FROM (SELECT *, cells -> ('$."' || row_key || '"') AS cell FROM keyed)
