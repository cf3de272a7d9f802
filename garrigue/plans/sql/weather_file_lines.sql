-- Every line of every weather file, with its fields.
SELECT
    *,
    [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(
            sep || line, sep || '("(?:[^"]|"")*"|[^' || sep || ']*)', 1
        )
    ] AS fields
FROM (
    SELECT
        file_id,
        dep,
        CASE WHEN contains(lines[1], ';') THEN ';' WHEN contains(lines[1], ',') THEN ','
            ELSE chr(9) END AS sep,
        unnest(lines) AS line,
        generate_subscripts(lines, 1)::INT AS line_no
    FROM (
        SELECT *, string_split_regex(ltrim(file_text, chr(65279)), '\r?\n') AS lines
        FROM weather_files
    )
)
