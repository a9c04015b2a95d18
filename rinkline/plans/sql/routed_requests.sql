-- Each request once, with the model in service when it arrived.
-- uses: ordered_swaps
SELECT request_id, try_cast(payload AS JSON) AS document,
    coalesce((SELECT arg_max(active, place) FROM ordered_swaps WHERE requested_at <= received_at),
        ['boosted-extra', '1.0.0']) AS model
FROM (SELECT DISTINCT * FROM predict_requests)
