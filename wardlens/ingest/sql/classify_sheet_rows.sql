SELECT *,
       CASE
           WHEN value_cells = 0 THEN 'empty'
           WHEN ltrim(region_name, ' ') ILIKE 'england%' THEN 'total'
           WHEN ltrim(trust_name, ' ') ILIKE 'england%' THEN 'total'
           WHEN trust_code IS NULL OR trust_name IS NULL THEN 'unidentified'
           ELSE 'trust'
       END AS row_kind
FROM (
    SELECT file_name, sheet, row_idx,
           max(cell_text) FILTER (col_idx = 1) AS region_name,
           max(cell_text) FILTER (col_idx = 3) AS trust_code,
           max(cell_text) FILTER (col_idx = 4) AS trust_name,
           count(coalesce(cell_text, cell_date::VARCHAR)) FILTER (col_idx >= 5) AS value_cells
    FROM sheet_cells
    WHERE row_idx >= 15
    GROUP BY ALL
)
