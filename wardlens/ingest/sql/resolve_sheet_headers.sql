SELECT l.file_name, l.sheet, l.col_idx,
       arg_max(d.cell_date, d.col_idx) AS report_date,
       metric_label,
       l.sheet || '_' || metric_label AS metric
FROM (
    SELECT *,
           regexp_replace(cell_text, '\A[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g') AS metric_label
    FROM sheet_cells
    WHERE row_idx = 14
) l
JOIN sheet_cells d
    ON d.file_name = l.file_name AND d.sheet = l.sheet AND d.col_idx BETWEEN 5 AND l.col_idx
WHERE d.row_idx = 13 AND d.cell_date IS NOT NULL AND metric_label <> ''
GROUP BY ALL
