SELECT
    aln_id,
    sample_name,
    chrom,
    pos,
    row_number() OVER (
        PARTITION BY sample_name ORDER BY first_tile NULLS LAST, chrom NULLS LAST, pos NULLS LAST, flag & 16, aln_id
    ) AS sort_rank
FROM alignments LEFT JOIN (SELECT chrom, min(tile_id) AS first_tile FROM genome GROUP BY chrom) USING (chrom)
