WITH placed AS (
    SELECT *, max(line_id) FILTER (line_text LIKE '>%') OVER (PARTITION BY file_name ORDER BY line_id) AS header_id
    FROM fasta_lines
), records AS (
    SELECT
        header_id,
        file_name,
        min_by(line_text, line_id) AS title,
        string_agg(if(line_id = header_id, '', regexp_replace(line_text, '[ \t\r]', '', 'g')), '' ORDER BY line_id) AS letters
    FROM placed
    WHERE header_id IS NOT NULL
    GROUP BY header_id, file_name
)
SELECT
    header_id AS line_id,
    file_name,
    regexp_extract(title, '^>([^ \t\r]*)', 1) AS record_name,
    nullif(regexp_extract(title, '^[^ \t\r]*[ \t\r]*(.*?)[ \t\r]*$', 1), '') AS description,
    upper(letters) AS residues,
    length(letters) AS residue_count
FROM records
