WITH renamed AS (
    SELECT file_path, string_split(file_path[7:], '_') AS fields, fields[1] || '_' || fields[4] || '.fastq.gz' AS new_name
    FROM project_files
    WHERE regexp_full_match(file_path, 'fastq/[^./][^/]*\.fastq\.gz')
)
SELECT
    file_path,
    new_name,
    CASE
        WHEN new_name IS NULL THEN 'skipped'
        WHEN count(*) OVER (PARTITION BY new_name) > 1 THEN 'collision'
        WHEN 'fastq/' || new_name IN (SELECT file_path FROM project_files) THEN 'collision'
        ELSE 'rename'
    END AS status
FROM renamed
