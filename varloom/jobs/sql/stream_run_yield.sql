WITH checked AS (
    SELECT DISTINCT
        *,
        (length(bases) = length(quals) AND regexp_full_match(bases, '[ACGTNacgtn]*') AND regexp_full_match(quals, '[!-~]*'))
            IS TRUE AS is_valid
    FROM raw_reads
)
SELECT
    sample_name,
    make_timestamp(epoch_us(sequenced_at))::DATE AS run_day,
    count(*) FILTER (is_valid) AS valid_reads,
    count(*) FILTER (NOT is_valid) AS invalid_reads,
    sum(if(is_valid, length(bases), 0))::BIGINT AS base_count,
    sum(if(is_valid, length(regexp_replace(quals, '[!->]', '', 'g')), 0))::BIGINT AS q30_bases
FROM checked
GROUP BY ALL
