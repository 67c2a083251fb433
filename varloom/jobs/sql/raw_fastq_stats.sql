WITH files AS (
    SELECT
        sample_name,
        count(*) AS read_count,
        min(length(bases)) AS shortest,
        floor(10 * sum(length(bases)) / count(*) + 0.5) AS mean_tenths,
        max(length(bases)) AS longest
    FROM raw_reads
    WHERE bases IS NOT NULL
    GROUP BY sample_name, mate
)
SELECT
    sample_name AS id,
    sum(read_count)::BIGINT AS reads_raw_total,
    min(shortest)::INTEGER AS reads_raw_len_min,
    avg(mean_tenths) / 10 AS reads_raw_len_avg,
    max(longest)::INTEGER AS reads_raw_len_max
FROM files
GROUP BY sample_name
