SELECT
    file_id,
    CASE WHEN coalesce(file_text, '') = '' THEN 'empty' WHEN kept_lines IS NULL THEN 'no_header'
        WHEN kept_lines = 0 THEN 'no_data' ELSE 'ok' END AS file_status,
    figures.* EXCLUDE (file_id)
FROM weather_files
LEFT JOIN (
    SELECT
        h.file_id,
        CASE h.sep WHEN ';' THEN 'semicolon' WHEN ',' THEN 'comma' ELSE 'tab' END AS sep_name,
        len(h.fields)::INT AS n_columns,
        33 - len(list_intersect(h.fields, [
            'RR', 'DRR', 'TN', 'HTN', 'TX', 'HTX', 'TM', 'TMNX', 'TNSOL', 'TN50', 'TAMPLI',
            'TNTXM', 'FFM', 'FXI', 'DXI', 'HXI', 'FXY', 'DXY', 'HXY', 'FXI3S', 'HXI3S', 'UN',
            'HUN', 'UX', 'HUX', 'DHUMI40', 'DHUMI80', 'TSVM', 'UM', 'ORAG', 'BRUME', 'ETPMON',
            'ETPGRILLE'
        ]))::INT AS absent_measures,
        count(*) FILTER (len(l.fields) <= len(h.fields)) AS kept_lines,
        count(*) FILTER (len(l.fields) < len(h.fields)) AS short_lines,
        count(*) FILTER (len(l.fields) > len(h.fields)) AS long_lines
    FROM weather_file_lines h
    LEFT JOIN weather_file_lines l ON h.file_id = l.file_id AND l.line_no > 1 AND l.line != ''
    WHERE h.line_no = 1 AND list_has_all(h.fields, ['POSTE', 'DATE'])
    GROUP BY ALL
) figures USING (file_id)
