WITH split AS (
    SELECT aln_id, sample_name, chrom, pos, regexp_extract_all(cigar, '[0-9]+[MDN=X]') AS texts
    FROM alignments
    WHERE (flag & (4 + 256 + 512 + 1024)) = 0 AND chrom IS NOT NULL AND pos IS NOT NULL
), operations AS (
    SELECT * EXCLUDE (texts), unnest(texts) AS text, generate_subscripts(texts, 1) AS place FROM split
), spans AS (
    SELECT *, text[:-2]::BIGINT AS size, (pos + sum(text[:-2]::BIGINT) OVER (PARTITION BY aln_id ORDER BY place))::BIGINT AS stop
    FROM operations
), covered AS (
    SELECT sample_name, chrom, unnest(range(stop - size, stop)) AS pos FROM spans WHERE text[-1] IN ('M', '=', 'X')
)
SELECT sample_name, chrom, pos, count(*) AS depth FROM covered GROUP BY ALL
