-- cases: request_inputs
-- uses: routed_requests, model_scores
WITH needs AS (
    SELECT request_id, document, unnest(features) AS feature
    FROM routed_requests JOIN model_registry ON model = [model_name, model_version] AND intercept IS NOT NULL
),
checked AS (
    SELECT request_id, n.feature, list(id.row_no ORDER BY id.row_no) AS row_nos,
        coalesce(any_value(json_type(document, '$.' || n.feature)) = 'OBJECT', false) AND count(value) = count(id) AS sound
    FROM needs n LEFT JOIN cases c ON id.request_id = n.request_id AND c.feature = n.feature
    GROUP BY request_id, n.feature
),
valid AS (
    SELECT request_id, any_value(row_nos) AS row_nos FROM checked
    GROUP BY request_id HAVING bool_and(sound) AND count(DISTINCT row_nos) = 1
),
answers AS (
    SELECT request_id, model, unnest(coalesce(row_nos, [-1])) AS row_no FROM routed_requests LEFT JOIN valid USING (request_id)
)
SELECT request_id, row_no, model[1] AS model_name, model[2] AS model_version, row_no >= 0 AS accepted, preds_prob,
    (preds_prob > 0.5)::INTEGER AS prediction
FROM answers a
LEFT JOIN model_scores s ON id.request_id = a.request_id AND id.row_no = a.row_no AND model = [s.model_name, s.model_version]
WHERE row_no IS NOT NULL
