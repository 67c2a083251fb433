WITH flagged AS (
    SELECT *, (flag & 512) > 0 AS qc_failed, (flag & 2304) = 0 AS is_primary, (flag & 2305) = 1 AS is_paired
    FROM alignments
), wanted AS (
    SELECT DISTINCT sample_name, unnest([false, true]) AS qc_failed FROM alignments
)
SELECT
    sample_name,
    qc_failed,
    count(flag) AS total_rows,
    count(*) FILTER (is_primary) AS primary_rows,
    count(*) FILTER ((flag & 256) > 0) AS secondary_rows,
    count(*) FILTER ((flag & 2304) = 2048) AS supplementary_rows,
    count(*) FILTER ((flag & 1024) > 0) AS duplicate_rows,
    count(*) FILTER ((flag & 4) = 0) AS mapped_rows,
    count(*) FILTER (is_primary AND (flag & 1024) > 0) AS primary_duplicates,
    count(*) FILTER (is_primary AND (flag & 4) = 0) AS primary_mapped,
    count(*) FILTER (is_paired) AS paired,
    count(*) FILTER (is_paired AND (flag & 64) > 0) AS read1,
    count(*) FILTER (is_paired AND (flag & 128) > 0) AS read2,
    count(*) FILTER (is_paired AND (flag & 6) = 2) AS properly_paired,
    count(*) FILTER (is_paired AND (flag & 12) = 0) AS both_mapped,
    count(*) FILTER (is_paired AND (flag & 12) = 8) AS singletons,
    count(*) FILTER (is_paired AND (flag & 12) = 0 AND chrom <> mate_chrom) AS mate_elsewhere,
    count(*) FILTER (is_paired AND (flag & 12) = 0 AND chrom <> mate_chrom AND mapq >= 5) AS mate_elsewhere_q5
FROM wanted LEFT JOIN flagged USING (sample_name, qc_failed)
GROUP BY sample_name, qc_failed
