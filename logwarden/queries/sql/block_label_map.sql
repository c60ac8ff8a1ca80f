SELECT block_id, label, coalesce(label = 'Anomaly', false) AS is_anomaly, label_rows,
    labels + (label_rows > filled)::INTEGER > 1 AS conflicting
FROM (
    SELECT *, count(*) OVER block AS label_rows, count(label) OVER block AS filled,
        count(DISTINCT label) OVER block AS labels, max(label_no) OVER block AS last_no
    FROM block_labels
    WHERE block_id IS NOT NULL
    WINDOW block AS (PARTITION BY block_id)
)
WHERE label_no = last_no
