-- uses: source_snapshot
SELECT DISTINCT source_changes.*, source_timestamp, is_changed
FROM source_changes JOIN source_snapshot USING (change_id)
