SELECT
    file_id, line_no, dep, cell['POSTE'] AS poste, cell['DATE'] AS date_txt,
    cell['RR'] AS rr, cell['DRR'] AS drr, cell['TN'] AS tn, cell['HTN'] AS htn,
    cell['TX'] AS tx, cell['HTX'] AS htx, cell['TM'] AS tm, cell['TMNX'] AS tmnx,
    cell['TNSOL'] AS tnsol, cell['TN50'] AS tn50, cell['TAMPLI'] AS tampli,
    cell['TNTXM'] AS tntxm, cell['FFM'] AS ffm, cell['FXI'] AS fxi, cell['DXI'] AS dxi,
    cell['HXI'] AS hxi, cell['FXY'] AS fxy, cell['DXY'] AS dxy, cell['HXY'] AS hxy,
    cell['FXI3S'] AS fxi3s, cell['HXI3S'] AS hxi3s, cell['UN'] AS un, cell['HUN'] AS hun,
    cell['UX'] AS ux, cell['HUX'] AS hux, cell['DHUMI40'] AS dhumi40,
    cell['DHUMI80'] AS dhumi80, cell['TSVM'] AS tsvm, cell['UM'] AS um, cell['ORAG'] AS orag,
    cell['BRUME'] AS brume, cell['ETPMON'] AS etpmon, cell['ETPGRILLE'] AS etpgrille
FROM (
    SELECT
        l.*,
        map(h.fields, [nullif(field, '') FOR field IN list_resize(l.fields, len(h.fields))]) AS cell
    FROM weather_file_lines l
    JOIN weather_file_lines h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE list_has_all(h.fields, ['POSTE', 'DATE'])
        AND l.line_no > 1 AND l.line != '' AND len(l.fields) <= len(h.fields)
)
