SELECT sample_name, chrom, pos, record_id, end_pos, ref_allele, alt_alleles, gt, dp, gq, called_at
FROM gvcf_records
QUALIFY row_number() OVER (PARTITION BY sample_name, chrom, pos ORDER BY called_at DESC, record_id DESC) = 1
