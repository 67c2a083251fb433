SELECT
    sample_name,
    mate,
    count(*) AS num_seqs,
    sum(length(bases))::BIGINT AS sum_len,
    min(length(bases))::INTEGER AS min_len,
    floor(10 * sum(length(bases)) / count(*) + 0.5) / 10 AS avg_len,
    max(length(bases))::INTEGER AS max_len
FROM raw_reads
WHERE bases IS NOT NULL
GROUP BY sample_name, mate
