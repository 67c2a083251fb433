WITH valid AS (
    SELECT DISTINCT sample_name, read_name, mate, upper(bases) AS bases, quals
    FROM raw_reads
    WHERE length(bases) = length(quals) AND regexp_full_match(bases, '[ACGTNacgtn]*') AND regexp_full_match(quals, '[!-~]*')
), cycles AS (
    SELECT *, unnest(generate_series(1, length(bases)))::INTEGER AS cycle_no FROM valid
)
SELECT
    sample_name,
    mate,
    cycle_no,
    count(*) AS base_count,
    sum(ascii(quals[cycle_no]) - 33) / count(*) AS mean_quality,
    count(*) FILTER (bases[cycle_no] = 'A') AS a_count,
    count(*) FILTER (bases[cycle_no] = 'C') AS c_count,
    count(*) FILTER (bases[cycle_no] = 'G') AS g_count,
    count(*) FILTER (bases[cycle_no] = 'T') AS t_count,
    count(*) FILTER (bases[cycle_no] = 'N') AS n_count
FROM cycles
GROUP BY sample_name, mate, cycle_no
