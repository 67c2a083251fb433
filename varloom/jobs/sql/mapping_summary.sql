SELECT
    sample_name AS sample_id,
    count(*) FILTER ((flag & 516) = 0) AS reads_mapped_total,
    count(*) FILTER ((flag & 1536) = 1024) AS reads_mapped_duplicates,
    count(*) FILTER ((flag & 516) = 4) AS reads_mapped_unmapped
FROM alignments
GROUP BY sample_name
