-- uses: row_counts
FROM row_counts
