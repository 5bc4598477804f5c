-- Each path's last usable upload.
-- uses: usable_uploads
SELECT side, file_id, unit_id AS sender
FROM usable_uploads
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY received_at DESC, file_id DESC) = 1
