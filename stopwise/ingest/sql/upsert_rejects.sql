-- uses: changed_ids
FROM changed_ids WHERE reason IS NOT NULL
