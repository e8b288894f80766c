WITH {{entries}}
SELECT r.dataset_id, r.folder,
       CASE WHEN s.folder IS NULL THEN 'never_run'
            WHEN s.committed_at IS NULL OR s.data_files = 0 THEN 'unfinished'
            WHEN s.committed_at < r.committed_at THEN 'stale' END AS reason,
       r.committed_at AS raw_marked_at, s.committed_at AS silver_marked_at
FROM folders r
LEFT JOIN folders s ON s.layer = 'silver' AND s.dataset_id = r.dataset_id AND s.folder = r.folder
WHERE r.layer = 'raw' AND r.committed_at IS NOT NULL AND r.data_files > 0 AND reason IS NOT NULL
