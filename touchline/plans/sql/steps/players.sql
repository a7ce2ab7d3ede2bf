-- `players` has the rows of all `sound` files, and `names` those that count for each side.
sheets AS (
    SELECT *,
        list_transform(
            regexp_extract_all(csv_text, '("[^"]*"|[^"\r\n])+'),
            lambda line: list_transform(
                regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1),
                lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            )
        ) AS lines
    FROM roster_files
    WHERE regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*)(,|\r?\n))*')
),
listed AS (
    SELECT file_id, row_no::INTEGER AS row_no, match_id, team_id, team_name,
        len(cells) = len(header) AS is_even,
        coalesce(cells[list_position(header, 'Number')], row_no::VARCHAR) AS number,
        coalesce(cells[list_position(header, 'Name')], 'Player ' || row_no) AS player_name,
        coalesce(nullif(cells[list_position(header, 'Position')], ''), 'MF') AS player_position
    FROM (
        SELECT *, lines[1] AS header, unnest(lines[2:]) AS cells,
            generate_subscripts(lines[2:], 1) AS row_no
        FROM sheets
    )
),
sound AS (
    SELECT * FROM sheets
    WHERE len(lines) > 0 AND file_id NOT IN (
        SELECT file_id FROM listed WHERE NOT (is_even AND regexp_full_match(number, '\d{1,9}'))
    )
),
players AS (
    SELECT *, 'player_' || team_id || '_' || number AS player_id
    FROM listed WHERE file_id IN (SELECT file_id FROM sound)
),
names AS (
    SELECT match_id, team_id, player_id, arg_min(player_name, row_no) AS player_name
    FROM players
    WHERE file_id IN (SELECT max(file_id) FROM sound GROUP BY match_id, team_id)
    GROUP BY ALL
)
