-- Every line of every register export, with its fields.
SELECT
    *,
    [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1)
    ] AS fields
FROM (
    SELECT export_id, skip_lines, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split_regex(file_text, '\r?\n') AS lines FROM fire_exports)
)
