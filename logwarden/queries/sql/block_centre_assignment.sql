SELECT block_id, (list_position(distances, list_min(distances)) - 1)::INTEGER AS cluster_id,
    list_min(distances) AS centre_distance,
    ['NORMAL', 'SUSPECT', 'CRITIQUE'][cluster_id + 1] AS anomaly_label, is_truly_anomaly,
    (cluster_id = 2 * is_truly_anomaly)::INTEGER AS correct
FROM block_aggregate JOIN (
    SELECT block_id, list_transform(
        [[-0.17, -0.15, -0.5], [-0.17, -0.15, 1.3], [4, 4, 0]]::DOUBLE[][],
        lambda centre: list_distance(centre, [z_rate, z_anomaly, z_total])) AS distances
    FROM block_features_scaled
) USING (block_id)
