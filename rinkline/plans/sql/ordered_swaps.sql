-- Swap requests in order, with the model asked for if it loads and the model active afterwards.
SELECT swap_id, requested_at, row_number() OVER in_order AS place,
    CASE WHEN entry_id IS NOT NULL THEN [s.model_name, s.model_version] END AS requested,
    coalesce(last_value(requested IGNORE NULLS) OVER in_order, ['boosted-extra', '1.0.0']) AS active
FROM swap_requests s
LEFT JOIN model_registry r ON r.model_name = s.model_name AND r.model_version = s.model_version AND intercept IS NOT NULL
WINDOW in_order AS (ORDER BY requested_at, swap_id)
