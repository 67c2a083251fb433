WITH gvcfs AS (
    SELECT regexp_extract(file_path, '^gvcf/([^/]+)\.vcf\.gz$', 1) AS sample_name, file_path FROM project_files
)
SELECT
    sample_name,
    file_path,
    row_number() OVER (ORDER BY sample_name || '.vcf') AS line_no,
    'fastq/' || sample_name || '_R1.fastq.gz' NOT IN (SELECT file_path FROM project_files) AS is_stale
FROM gvcfs
WHERE sample_name <> ''
