WITH {{entries}}
SELECT dataset_id, layer, folder,
       CASE WHEN starts_with(folder, 'ingest_date=') THEN {{iso_date substr(folder, 13)}} END AS ingest_date,
       data_files, data_bytes, committed_at,
       CASE WHEN committed_at IS NULL THEN if(data_files > 0, 'uncommitted', 'empty')
            ELSE if(data_files > 0, 'committed', 'marker_only') END AS state
FROM folders
