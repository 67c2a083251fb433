"""SQL expressions for classifying alleles."""

NON_REF = "<NON_REF>"


def is_symbolic(alt: str) -> str:
    return f"({alt} IN ('*', '.') OR startswith({alt}, '<'))"


def allele_type(ref: str, alt: str) -> str:
    """Classify an allele as SYMBOLIC, SNP, MNP or INDEL."""
    return f"""CASE WHEN {is_symbolic(alt)} THEN 'SYMBOLIC' WHEN length({ref}) != length({alt}) THEN 'INDEL'
        WHEN length({ref}) = 1 THEN 'SNP' ELSE 'MNP' END"""


def record_type(ref: str, alts: str) -> str:
    """Return the type shared by a record's ALT alleles, MIXED if they differ, or SYMBOLIC if there are none."""
    return f"""aggregate(transform({alts}, alt -> {allele_type(ref, "alt")}), cast(NULL AS string),
        (seen, kind) -> if(seen IS NULL OR seen = kind, kind, 'MIXED'), seen -> coalesce(seen, 'SYMBOLIC'))"""


def is_transition(ref: str, alt: str) -> str:
    """Return true for A/G and C/T SNPs, false for other SNPs, and null for non-SNP alleles."""
    substitution = f"upper(concat({ref}, {alt}))"
    return f"CASE WHEN {allele_type(ref, alt)} = 'SNP' THEN {substitution} IN ('AG', 'GA', 'CT', 'TC') END"


def titv_ratio(transition: str, condition: str = "true") -> str:
    """Aggregate per-row `is_transition` values into a transition/transversion (Ti/Tv) ratio."""
    return f"try_divide(count_if({condition} AND {transition}), count_if({condition} AND NOT {transition}))"


def extend_alts(alts: str, original_ref: str, extended_ref: str) -> str:
    """Rewrite ALT alleles against a longer REF by appending the bases missing from their original REF."""
    return f"""transform({alts}, alt ->
        if({is_symbolic("alt")}, alt, concat(alt, substr({extended_ref}, length({original_ref}) + 1))))"""
