"""SQL expressions for GT strings, genotype likelihoods in VCF order, and per-sample FORMAT fields."""

from collections.abc import Callable
from itertools import count
from math import comb

from varloom.functions import bind, only_if
from varloom.functions.text import (
    UNSIGNED_INT_PATTERN,
    join_array,
    matches,
    null_if_in,
    parse_int,
    parse_int_list,
)
from varloom.schemas import GENOTYPE_SCHEMA, GENOTYPE_FIELDS

MAX_GENOTYPE_QUALITY = 99
MAX_GENOTYPES = 1024


def pl_index(*alleles: str) -> str:
    """Return the 0-based PL index for the given allele indices: k(k+1)/2 + j for genotype j/k with j <= k."""
    if len(alleles) == 2:
        return _sorted_pl_index(
            [f"least({', '.join(alleles)})", f"greatest({', '.join(alleles)})"]
        )
    sorted_alleles = [f"ascending[{n}]" for n in range(len(alleles))]
    return bind(
        _sorted_pl_index(sorted_alleles),
        ascending=f"sort_array(array({', '.join(alleles)}))",
    )


def _sorted_pl_index(sorted_alleles: list[str]) -> str:
    """Compute the PL index as the sum of C(a + n - 1, n), where a is the n-th allele index and n starts at 1."""
    terms = []
    for n, allele in enumerate(sorted_alleles):
        terms.append(f"bigint({allele})")
        for factor in range(1, n + 1):
            terms[-1] += f" * ({allele} + {factor}) div {factor + 1}"
    return f"int({' + '.join(terms)})"


def transform_genotypes(
    allele_count: str, ploidy: int, func: Callable[[list[str]], str]
) -> str:
    """Build an array in PL order by applying `func` to each genotype's sorted allele indices."""
    alleles = [f"allele_{n}" for n in range(ploidy)]
    upper_bounds = [*alleles[1:], f"{allele_count} - 1"]
    result = (
        f"transform(sequence(0, {upper_bounds[0]}), {alleles[0]} -> {func(alleles)})"
    )
    for allele, upper_bound in zip(alleles[1:], upper_bounds[1:]):
        result = f"flatten(transform(sequence(0, {upper_bound}), {allele} -> {result}))"
    return result


def max_allele_count(max_genotypes: int, ploidy: int) -> int:
    """Return the largest allele count, including REF, that yields at most `max_genotypes` genotypes."""
    return next(
        num_alleles
        for num_alleles in count(1)
        if comb(num_alleles + ploidy, ploidy) > max_genotypes
    )


def alleles_at(index: str, allele_count: str, ploidy: int = 2) -> str:
    """Return the sorted allele indices of the genotype at a 0-based PL index."""
    if ploidy == 2:
        max_allele = f"cast((sqrt(8 * ({index}) + 1) - 1) / 2 AS int)"
        return f"array(cast({index} - {max_allele} * ({max_allele} + 1) div 2 AS int), {max_allele})"
    genotypes = transform_genotypes(
        allele_count, ploidy, lambda alleles: f"array({', '.join(alleles)})"
    )
    return f"get({genotypes}, int({index}))"


def biallelic_pl(pl: str, alt: str, ploidy: int = 2) -> str:
    """Subset PL to the genotypes made of REF and one ALT allele, ordered by ALT dosage."""
    indices = (
        _sorted_pl_index(["0"] * (ploidy - dosage) + [alt] * dosage)
        for dosage in range(ploidy + 1)
    )
    return f"array({', '.join(f'get({pl}, {index})' for index in indices)})"


def remap_pl(pl: str, old_indices: str, ploidy: int = 2) -> str:
    """Remap PL to a new allele list, given each allele's old index. Null indices produce null entries."""

    def lookup_pl(alleles: list[str]) -> str:
        old_alleles = [f"{old_indices}[{allele}]" for allele in alleles]
        return only_if(
            f"{' + '.join(old_alleles)} IS NOT NULL",
            f"get({pl}, {pl_index(*old_alleles)})",
        )

    return only_if(
        f"{pl} IS NOT NULL",
        transform_genotypes(f"size({old_indices})", ploidy, lookup_pl),
    )


def genotype_quality(pl: str) -> str:
    """Compute GQ as the second-smallest PL, capped at `MAX_GENOTYPE_QUALITY`. The smallest PL must be 0."""
    return f"least(get(sort_array({pl}), 1), {MAX_GENOTYPE_QUALITY})"


def map_alleles(gt: str, func: Callable[[str], str]) -> str:
    """Apply `func` to each allele index in GT, preserving separators and no-calls. Null results become '.'."""
    mapped_allele = f"coalesce(cast({func('try_cast(token AS int)')} AS string), '.')"
    return f"""array_join(transform(regexp_extract_all({gt}, '[0-9]+|[^0-9]+', 0),
        token -> if(ascii(token) BETWEEN 48 AND 57, {mapped_allele}, token)), '')"""


def remap_gt(gt: str, old_indices: str) -> str:
    """Remap GT to a new allele list, given each allele's old index. Dropped alleles become '.'."""
    return map_alleles(
        gt, lambda allele: f"nullif(array_position({old_indices}, {allele}), 0) - 1"
    )


def genotype_struct(sample_name: str, **fields: str) -> str:
    """Build a struct for the `genotypes` array. Omitted fields are null."""
    values = ", ".join(fields.get(name, "NULL") for name in GENOTYPE_FIELDS)
    return f"cast(struct({sample_name}, {values}) AS {GENOTYPE_SCHEMA})"


def update_genotype_fields(**updates: str) -> str:
    """Replace fields in `genotypes` with SQL expressions that refer to each sample's struct as `g`."""
    fields = {name: f"g.{name}" for name in GENOTYPE_FIELDS} | updates
    return f"transform(genotypes, g -> {genotype_struct('g.sample_name', **fields)})"


def sample_field_value(key: str) -> str:
    """Look up one of the `format_keys` in a sample's split `cell`; null if absent, omitted, empty or '.'."""
    return null_if_in(
        f"get(cell, cast(array_position(format_keys, '{key.upper()}') AS int) - 1)",
        "",
        ".",
    )


def parse_field(name: str, text: str) -> str:
    """Parse a genotype field from a string into its schema type."""
    dtype = GENOTYPE_FIELDS[name]
    if dtype == "string":
        return text
    return parse_int_list(text) if dtype.startswith("array") else parse_int(text, dtype)


def format_field(name: str, genotype: str) -> str:
    """Format a field of a genotype struct as a string, preserving null."""
    if GENOTYPE_FIELDS[name].startswith("array"):
        return join_array(f"{genotype}.{name}")
    return f"cast({genotype}.{name} AS string)"


def alt_thousandths(ref_depth: str, alt_depth: str) -> str:
    """Return the ALT allele fraction in thousandths, rounded half to even, or null at zero depth.

    Scaling before dividing makes every tie end in .5, which a double represents exactly.
    """
    return f"bigint(rint(try_divide(1000D * {alt_depth}, bigint({ref_depth}) + {alt_depth})))"


def parse_allele_depth(ad: str, side: int) -> str:
    """Parse the first (`side` 1) or last (-1) value of an AD string; null unless all values are unsigned integers."""
    is_valid = matches(ad, f"{UNSIGNED_INT_PATTERN}(,{UNSIGNED_INT_PATTERN})*+")
    return f"CASE WHEN {is_valid} THEN cast(substring_index({ad}, ',', {side}) AS bigint) END"
