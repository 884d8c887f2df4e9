-- uses: numbered_summary
SELECT * EXCLUDE line_no FROM numbered_summary ORDER BY line_no
