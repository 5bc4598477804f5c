-- The uploads that are accepted and have a body.
-- uses: sheet_files
SELECT uploads.* FROM uploads JOIN sheet_files USING (side, file_id) WHERE accepted AND body_rows > 0
