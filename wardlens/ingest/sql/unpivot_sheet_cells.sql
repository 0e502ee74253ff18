SELECT file_name, sheet, row_idx, col_idx, report_date, region_name, trust_code, trust_name, metric,
       try_cast(cell_text AS DOUBLE) AS value
FROM sheet_cells
JOIN (${resolve_sheet_headers}) USING (file_name, sheet, col_idx)
JOIN (${classify_sheet_rows}) USING (file_name, sheet, row_idx)
WHERE trust_name IS NOT NULL
  AND regexp_full_match(cell_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
  AND isfinite(value)
