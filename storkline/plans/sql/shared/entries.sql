entries AS (
    SELECT *, coalesce(left(entry_name, 1) NOT IN ('_', '.'), false) AS is_data
    FROM zone_entries
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, layer, folder, entry_name ORDER BY modified_at DESC, size_bytes DESC NULLS LAST
    ) = 1
),
folders AS (
    SELECT dataset_id, layer, folder,
           count(*) FILTER (is_data) AS data_files,
           coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
           max(modified_at) FILTER (entry_name = '_SUCCESS') AS committed_at
    FROM entries
    GROUP BY ALL
)
