WITH reports AS (
    SELECT
        regexp_extract(file_path, '/(.*)\.bam\.flagstat\.txt$', 1) AS sample_id,
        try_cast(regexp_extract(file_text, '(?m)^([0-9]{1,18}) \+ [0-9]{1,18} in total', 1) AS BIGINT) AS total,
        try_cast(regexp_extract(file_text, '(?m)^([0-9]{1,18}) \+ [0-9]{1,18} mapped', 1) AS BIGINT) AS mapped,
        try_cast(regexp_extract(file_text, '(?m)^([0-9]{1,18}) \+ [0-9]{1,18} duplicates', 1) AS BIGINT) AS duplicates
    FROM project_files
    WHERE regexp_full_match(file_path, 'flagstat/[^/]*\.bam\.flagstat\.txt')
)
SELECT sample_id, mapped AS reads_mapped_total, duplicates AS reads_mapped_duplicates, total - mapped AS reads_mapped_unmapped
FROM reports
WHERE total + mapped + duplicates IS NOT NULL
