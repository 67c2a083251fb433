WITH contigs AS (
    SELECT chrom, upper(string_agg(bases, '' ORDER BY start_pos)) AS contig FROM genome GROUP BY chrom
), compared AS (
    SELECT
        record_id,
        upper(ref_allele) AS given,
        [upper(alt) FOR alt IN alt_alleles] AS alts,
        CASE WHEN pos + length(ref_allele) - 1 <= length(contig) THEN substr(contig, pos, length(ref_allele)) END AS genome_bases
    FROM cohort_variants LEFT JOIN contigs USING (chrom)
)
SELECT
    record_id,
    CASE
        WHEN genome_bases IS NULL THEN 'off_genome'
        WHEN genome_bases = given THEN 'match'
        WHEN list_contains(alts, genome_bases) THEN 'swapped'
        ELSE 'mismatch'
    END AS status,
    genome_bases,
    coalesce(genome_bases, given) AS fixed_ref,
    [if(n = list_position(alts, genome_bases), given, alt) FOR alt, n IN alts] AS fixed_alts
FROM compared
