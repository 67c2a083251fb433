WITH overhanging AS (
    SELECT
        chrom,
        start_pos,
        left(string_agg(upper(bases), '') OVER ahead, length(bases) + 18) AS stretch
    FROM genome
    WINDOW ahead AS (PARTITION BY chrom ORDER BY start_pos ROWS BETWEEN CURRENT ROW AND 18 FOLLOWING)
), words AS (
    SELECT chrom, start_pos + place AS pos, substr(stretch, place, 19) AS kmer
    FROM (SELECT *, unnest(generate_series(1, length(stretch) - 18)) AS place FROM overhanging)
)
SELECT chrom, pos, kmer, (count(*) OVER (PARTITION BY kmer))::INTEGER AS occurrences
FROM words
WHERE regexp_full_match(kmer, '[ACGT]*')
QUALIFY occurrences <= 500
