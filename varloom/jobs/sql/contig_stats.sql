WITH contigs AS (
    SELECT chrom, sum(length(bases))::BIGINT AS contig_length FROM genome GROUP BY chrom
    UNION ALL SELECT '*', 0
), wanted AS (
    SELECT sample_name, unnest((SELECT list(chrom) FROM contigs)) AS chrom FROM alignments GROUP BY sample_name
), placed AS (
    SELECT sample_name, if(contig_length IS NULL, '*', chrom) AS chrom, flag FROM alignments LEFT JOIN contigs USING (chrom)
)
SELECT
    sample_name,
    chrom,
    contig_length,
    count(*) FILTER ((flag & 4) = 0) AS mapped_rows,
    count(*) FILTER ((flag & 4) > 0) AS unmapped_rows
FROM wanted JOIN contigs USING (chrom) LEFT JOIN placed USING (sample_name, chrom)
GROUP BY ALL
