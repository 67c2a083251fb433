WITH contigs AS (
    SELECT chrom, string_agg(bases, '' ORDER BY start_pos) AS contig FROM genome GROUP BY chrom
), intervals AS (
    SELECT line_id, fields[1] AS chrom, try_cast(fields[2] AS BIGINT) AS start_pos, try_cast(fields[3] AS BIGINT) AS end_pos
    FROM (SELECT *, string_split(line_text, chr(9)) AS fields FROM bed_lines)
    WHERE line_text NOT LIKE '#%' AND regexp_full_match(fields[2] || ' ' || fields[3], '[0-9]{1,18} [0-9]{1,18}')
)
SELECT
    line_id,
    chrom,
    start_pos,
    end_pos,
    contig[start_pos + 1:end_pos] AS bases,
    coalesce(end_pos <= length(contig), false) AS is_complete
FROM intervals LEFT JOIN contigs USING (chrom)
WHERE start_pos < end_pos
