-- uses: shot_features
SELECT event_type, empty_net, unnest(['distance', 'angle']) AS measure, unnest([shot_distance, shot_angle]) AS value
FROM shot_features
