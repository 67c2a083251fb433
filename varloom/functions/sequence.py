"""SQL expressions for DNA and protein sequences."""

from itertools import product

# The standard genetic code: the codons TTT, TTC, TTA, TTG, TCT, ... and their amino acids.
CODONS = ["".join(bases) for bases in product("TCAG", repeat=3)]
AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"

# One-letter and three-letter amino acid codes.
ONE_LETTER_CODES = "ACDEFGHIKLMNPQRSTVWXY"
THREE_LETTER_CODES = "Ala Cys Asp Glu Phe Gly His Ile Lys Leu Met Asn Pro Gln Arg Ser Thr Val Trp Xaa Tyr".split()


def reverse_complement(bases: str) -> str:
    """Return the reverse complement of an uppercase DNA sequence."""
    return f"reverse(translate({bases}, 'ACGT', 'TGCA'))"


def orient_to_strand(bases: str, strand: str = "strand") -> str:
    """Orient uppercase plus-strand bases to `strand`, reverse-complementing them for the minus strand."""
    return f"CASE WHEN {strand} = '-' THEN {reverse_complement(bases)} ELSE {bases} END"


def amino_acid(codon: str) -> str:
    """Translate a codon to its one-letter amino acid code: '*' for a stop, 'X' if any base is not ACGT."""
    return (
        f"substr('X{AMINO_ACIDS}', find_in_set({codon}, '{','.join(CODONS)}') + 1, 1)"
    )


def translate_codons(bases: str) -> str:
    """Translate all complete codons to amino acids."""
    return f"array_join(transform(regexp_extract_all({bases}, '...', 0), codon -> {amino_acid('codon')}), '')"


def to_three_letter_codes(text: str) -> str:
    """Replace uppercase one-letter amino acid codes in `text` with three-letter codes."""
    three_letter_code = f"get(array{tuple(THREE_LETTER_CODES)}, instr('{ONE_LETTER_CODES}', letter) - 1)"
    return f"array_join(transform(split({text}, ''), letter -> coalesce({three_letter_code}, letter)), '')"


def count_chars(text: str, char_class: str) -> str:
    """Count the characters in `text` that match the regex character class `char_class`."""
    return f"(length({text}) - length(regexp_replace({text}, r'[{char_class}]+', '')))"


def common_prefix_length(left: str, right: str, limit: str) -> str:
    """Return the common prefix length of two sequences, up to `limit`. Binary inputs compare faster."""
    return _longest_match_length(
        limit, f"substr({left}, 1, shared + step) = substr({right}, 1, shared + step)"
    )


def common_suffix_length(left: str, right: str, limit: str) -> str:
    """Return the common suffix length of two sequences, up to `limit`."""
    return _longest_match_length(
        limit, f"substr({left}, -(shared + step)) = substr({right}, -(shared + step))"
    )


def _longest_match_length(limit: str, predicate: str) -> str:
    """Binary search for the match length, adding decreasing powers of two to `shared` when `predicate` holds."""
    steps = f"transform(sequence(cast(ceil(log2(greatest({limit}, 1))) AS int), 0, -1), bit -> shiftleft(1, bit))"
    return f"aggregate({steps}, 0, (shared, step) -> if(shared + step <= {limit} AND {predicate}, shared + step, shared))"
