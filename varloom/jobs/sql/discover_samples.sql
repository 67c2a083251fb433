WITH firsts AS (
    SELECT regexp_extract(file_path, '^fastq/([^/]+)_R1\.fastq\.gz$', 1) AS sample_name, * FROM project_files
)
SELECT
    sample_name,
    firsts.file_path AS r1_path,
    seconds.file_path AS r2_path,
    firsts.size_bytes + coalesce(seconds.size_bytes, 0) AS total_bytes,
    if(seconds.file_path IS NULL, 'missing_mate', 'ok') AS status
FROM firsts LEFT JOIN project_files AS seconds ON seconds.file_path = 'fastq/' || sample_name || '_R2.fastq.gz'
WHERE sample_name <> ''
