-- uses: exported_lines over pooled_records
FROM exported_lines_over_pooled_records
