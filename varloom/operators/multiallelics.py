"""Split multiallelic records by alternate allele, and join records at the same position."""

from pyspark.sql import DataFrame

from varloom.execution import materialize_lookup_table
from varloom.functions import bind, derive, aliased_columns, only_if
from varloom.functions.alleles import extend_alts
from varloom.functions.genotypes import (
    biallelic_pl,
    genotype_struct,
    map_alleles,
    transform_genotypes,
    update_genotype_fields,
    remap_pl,
)
from varloom.functions.info import info_entries, info_text, add_filter_labels
from varloom.functions.text import parse_float, join_array, parse_int

# The INFO keys that hold one value for each alternate allele.
PER_ALTERNATE_KEYS = ("AC", "AF", "MLEAC", "MLEAF")

_SITE_KEYS = ["chrom", "pos"]
_JOINED_COLUMNS = [
    *(
        "record_id",
        *_SITE_KEYS,
        "variant_id",
        "ref_allele",
        "alt_alleles",
        "qual",
        "info",
        "genotypes",
    ),
    *("ac", "an", "record_count", "conflicts", "unplaced"),
]


def split_multiallelics(variants: DataFrame, ploidy: int = 2) -> DataFrame:
    """Return one record per alternate allele, with its 1-based `alt_index`, `alt_allele`, `ac` and `af`.

    Other alternates are recoded as REF in GT and PGT. AD and PL are subset to REF and the selected alternate.
    """

    def get_alt_value(values: str) -> str:
        return f"get(split({values}, ','), alt_index - 1)"

    key = "substring_index(entry, '=', 1)"
    values = "substr(entry, instr(entry, '=') + 1)"
    entry = f"if({key} IN {PER_ALTERNATE_KEYS}, concat({key}, '=', coalesce({get_alt_value(values)}, '.')), entry)"
    gt, pgt = (
        map_alleles(field, lambda index: f"int({index} = alt_index)")
        for field in ("g.gt", "g.pgt")
    )
    genotypes = update_genotype_fields(
        gt=f"if(g.gt = '0/0', g.gt, {gt})",
        ad=only_if("g.ad IS NOT NULL", "array(get(g.ad, 0), get(g.ad, alt_index))"),
        pgt=only_if("g.pgt IS NOT NULL", pgt),
        pl=only_if("g.pl IS NOT NULL", biallelic_pl("g.pl", "alt_index", ploidy)),
    )
    return derive(
        variants.selectExpr("*", "posexplode(alt_alleles) AS (alt_index, alt_allele)"),
        alt_index="alt_index + 1",
        ac=parse_int(get_alt_value(info_text("AC")), "int"),
        af=parse_float(get_alt_value(info_text("AF"))),
        info=f"if(size(alt_alleles) = 1, info, array_join(transform(split(info, ';'), entry -> {entry}), ';'))",
        genotypes=f"if(size(alt_alleles) = 1, genotypes, {genotypes})",
        alt_alleles="array(alt_allele)",
    )


def join_multiallelics(variants: DataFrame, ploidy: int = 2) -> DataFrame:
    """Merge the records at each position into one record that uses the longest REF.

    `record_count` counts the merged records, and `conflicts` counts those excluded for a mismatched REF.
    The result has the union of their filter labels, the first record's ID and site annotations, and
    recomputed `ac` and `an`. Each depth and likelihood is the first non-null value, or null if there is none.
    A sample's genotype starts from its first call, and alternates from later records replace its REF or
    no-call alleles. `unplaced` counts the allele copies dropped because no such slot was left.
    """
    part_struct = "struct(first_id, ref_allele, alt_alleles, records, qual, first_record, filters, samples)"
    sites = _merge_by_alleles(variants).groupBy(*_SITE_KEYS)
    longest_ref = "array_min(transform(parts, p -> struct(-length(p.ref_allele), p.first_id, p.ref_allele)))"
    source_indices = "concat(array(0), transform(alt_alleles, alt -> int(nullif(array_position(own, alt), 0))))"
    is_single_record = "respelled = array(alt_alleles) AND parts[0].records = 1"
    single_record_calls = f"transform(parts[0].samples, g -> struct({_gt_or_no_call('g.calls[0].gt', ploidy)} AS gt, 0L AS lost))"
    excluded_keys = (*PER_ALTERNATE_KEYS, "AN", ".", "")
    annotations = f"filter(split(parts[0].first_record.info, ';'), e -> substring_index(e, '=', 1) NOT IN {excluded_keys})"
    counts = info_entries(
        AC=join_array("ac"),
        AF=join_array("transform(ac, n -> round(try_divide(n, an), 6))"),
        AN="an",
    )
    return derive(
        sites.agg(
            *aliased_columns(
                parts=f"sort_array(collect_list({part_struct}))", records="sum(records)"
            )
        ),
        ref_allele=f"{longest_ref}.ref_allele",
        parts="filter(parts, p -> startswith(ref_allele, p.ref_allele))",
        respelled=f"transform(parts, p -> {extend_alts('p.alt_alleles', 'p.ref_allele', 'ref_allele')})",
        alt_alleles="array_distinct(flatten(respelled))",
        numbers=f"transform(respelled, own -> {source_indices})",
        calls=f"if({is_single_record}, {single_record_calls}, transform(parts[0].samples, (g, s) -> {_joined_call(ploidy)}))",
        genotypes=f"if({is_single_record}, {_single_record_genotypes(ploidy)}, {_joined_genotypes(ploidy)})",
        record_id="parts[0].first_id",
        qual="array_max(parts.qual)",
        record_count="int(aggregate(parts, 0L, (total, p) -> total + p.records))",
        unplaced="int(aggregate(calls, 0L, (total, call) -> total + call.lost))",
        copies="cast(regexp_extract_all(array_join(calls.gt, '/'), '[0-9]+', 0) AS array<int>)",
        filters="array_join(flatten(parts.filters), ';')",
        conflicts="int(records - record_count)",
        ac="transform(alt_alleles, (alt, n) -> size(filter(copies, copy -> copy = n + 1)))",
        an="size(copies)",
        variant_id="parts[0].first_record.variant_id",
        labels=add_filter_labels(
            "array()", otherwise="if(contains(filters, 'PASS'), 'PASS', NULL)"
        ),
        info=f"concat_ws(';', {counts}, {annotations})",
    ).selectExpr(*_JOINED_COLUMNS, "labels AS filters")


def find_conflicting_records(variants: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the records that `join_multiallelics` excluded from `sites` because REF conflicts with `joined_ref`."""
    conflicting_sites = sites.where("conflicts > 0").selectExpr(
        *_SITE_KEYS, "ref_allele AS joined_ref"
    )
    return variants.join(materialize_lookup_table(conflicting_sites), _SITE_KEYS).where(
        "NOT startswith(joined_ref, upper(ref_allele))"
    )


def _merge_by_alleles(variants: DataFrame) -> DataFrame:
    """Aggregate any number of records with the same position and alleles into one row (a "part" of the site).

    For each sample, keep the first non-null `value` of each field and the distinct `calls` with their counts.
    """
    allele_keys = ["pos", "chrom", "ref_allele", "alt_alleles"]
    field_exprs = {name: name for name in ("ad", "dp", "gq", "pl")} | {
        "pgt": "struct(pgt, pid, ps)"
    }
    first_value_aggs = {
        name: f"min(if({name} IS NULL, NULL, struct(record_id, {expr} AS value)))"
        for name, expr in field_exprs.items()
    }
    # Keep record-level fields on the first sample only, to avoid shuffling a copy per sample.
    record_aggs = {
        "first_record": "min(if(place > 0, NULL, struct(record_id, variant_id, info)))",
        "filters": "collect_set(if(place > 0, NULL, filters))",
    }
    merge_aggs = {
        "first_id": "min(first_id)",
        "qual": "max(qual)",
        "first_record": "min(first_record)",
        "filters": "flatten(collect_list(filters))",
    }
    sample_struct = f"struct(sample_name, calls, {', '.join(first_value_aggs)})"
    samples = (
        f"sort_array(collect_list(if(sample_name IS NULL, NULL, {sample_struct})))"
    )
    return (
        derive(
            variants,
            ref_allele="upper(ref_allele)",
            alt_alleles="transform(alt_alleles, alt -> upper(alt))",
        )
        .selectExpr("*", "posexplode_outer(genotypes) AS (place, genotype)")
        .select(
            *allele_keys,
            "record_id",
            "qual",
            "variant_id",
            "filters",
            "info",
            "place",
            "genotype.*",
        )
        .groupBy(*allele_keys, "sample_name", "gt")
        .agg(
            *aliased_columns(
                first_id="min(record_id)",
                records="count(*)",
                qual="max(qual)",
                **record_aggs,
                **first_value_aggs,
            )
        )
        .repartition(*_SITE_KEYS)
        .groupBy(*allele_keys, "sample_name")
        .agg(
            *aliased_columns(
                **merge_aggs,
                records="sum(records)",
                calls="collect_list(struct(first_id, gt, records))",
            ),
            *aliased_columns(**{name: f"min({name})" for name in first_value_aggs}),
        )
        .groupBy(*allele_keys)
        .agg(*aliased_columns(**merge_aggs, records="max(records)", samples=samples))
    )


def _gt_or_no_call(gt: str, ploidy: int) -> str:
    return f"coalesce({gt}, '{'/'.join('.' * ploidy)}')"


def _null_entries(field: str, ploidy: int) -> str:
    return transform_genotypes(
        "size(alt_alleles) + 1", ploidy if field == "pl" else 1, lambda _: "int(NULL)"
    )


def _single_record_genotypes(ploidy: int) -> str:
    """Build SQL for the genotypes at a position with only one record, which is the common case."""
    fields = {name: f"g.{name}.value" for name in ("dp", "gq")}
    fields |= {name: f"g.pgt.value.{name}" for name in ("pgt", "pid", "ps")}
    fields |= {
        name: f"coalesce(g.{name}.value, {_null_entries(name, ploidy)})"
        for name in ("ad", "pl")
    }
    return f"transform(parts[0].samples, (g, s) -> {genotype_struct('g.sample_name', gt='calls[s].gt', **fields)})"


def _joined_genotypes(ploidy: int) -> str:
    """Build SQL that merges genotypes across parts. `n` is the index of part `p`, and `s` is the sample index."""
    merged = genotype_struct(
        "name",
        gt="calls[s].gt",
        ad=_coalesce_entries(
            "ad",
            "transform(numbers[n], number -> get(p.samples[s].ad.value, number))",
            ploidy,
        ),
        pl=_coalesce_entries(
            "pl", remap_pl("p.samples[s].pl.value", "numbers[n]", ploidy), ploidy
        ),
        dp="array_min(transform(parts, p -> p.samples[s].dp)).value",
        gq="array_min(transform(parts, p -> p.samples[s].gq)).value",
        pgt=only_if("phase IS NOT NULL", _joined_pgt()),
        pid="phase.pid",
        ps="phase.ps",
    )
    merged = bind(
        merged, phase="array_min(transform(parts, p -> p.samples[s].pgt)).value"
    )
    return f"transform(parts[0].samples.sample_name, (name, s) -> {merged})"


def _coalesce_entries(field: str, remapped_entries: str, ploidy: int) -> str:
    candidates = f"transform(parts, (p, n) -> struct(p.samples[s].{field}.record_id AS id, {remapped_entries} AS entries))"
    return f"""aggregate(
        sort_array(filter({candidates}, offer -> offer.id IS NOT NULL)),
        {_null_entries(field, ploidy)},
        (known, offer) -> zip_with(known, offer.entries, (old, new) -> coalesce(old, new)))"""


def _remap_allele_indices(gt: str) -> str:
    return map_alleles(
        gt,
        lambda index: f"if({index} = 0, 0, array_position(alt_alleles, get(respelled[n], {index} - 1)))",
    )


def _joined_pgt() -> str:
    """Build SQL for the merged PGT, taking each haplotype's first alternate from parts in the first `phase` set."""
    part_pgt = only_if(
        "p.samples[s].pgt.value.ps <=> phase.ps",
        _remap_allele_indices("p.samples[s].pgt.value.pgt"),
    )
    return f"""array_join(aggregate(
        array_compact(transform(parts, (p, n) -> split({part_pgt}, '[|]'))),
        cast(array() AS array<string>),
        (known, offer) -> zip_with(known, offer, (old, new) -> if(old NOT IN ('0', '.'), old, coalesce(new, old)))
    ), '|')"""


def _joined_call(ploidy: int) -> str:
    """Build SQL for a sample's merged, reindexed `gt`. `lost` counts the allele copies that had no free slot."""
    tokens = f"regexp_extract_all({_remap_allele_indices(_gt_or_no_call('c.gt', ploidy))}, '[0-9]+|[^0-9]', 0)"
    candidates = f"transform(p.samples[s].calls, c -> struct(c.first_id AS id, {tokens} AS tokens, c.records AS records))"

    def find_missing_alts(gt_tokens: str) -> str:
        return f"filter(offer.tokens, t -> t RLIKE '^[1-9]' AND NOT array_contains({gt_tokens}, t))"

    first_free_slot = "array_min(array_remove(array(array_position(held, '0'), array_position(held, '.')), 0L))"
    merged_tokens = f"""if(state.tokens IS NULL, offer.tokens, aggregate(
        {find_missing_alts("state.tokens")}, state.tokens,
        (held, alt) -> transform(held, (t, k) -> if(k + 1 = {first_free_slot}, alt, t))))"""
    free_slot_count = "size(filter(state.tokens, t -> t IN ('0', '.')))"
    # Duplicate calls add no alleles, but each one counts its still-missing alternates as dropped again.
    dropped_count = f"""if(state.tokens IS NULL, 0, greatest(size({find_missing_alts("state.tokens")}) - {free_slot_count}, 0))
        + (offer.records - 1) * size({find_missing_alts("after")})"""
    return f"""aggregate(
        sort_array(flatten(transform(parts, (p, n) -> {candidates}))),
        struct(cast(NULL AS array<string>) AS tokens, 0L AS lost),
        (state, offer) -> {bind(f"struct(after AS tokens, state.lost + {dropped_count} AS lost)", after=merged_tokens)},
        state -> struct(array_join(state.tokens, '') AS gt, state.lost AS lost))"""
