"""Hard filtering of variants by fixed thresholds. Filters label records; only `select_passing` drops them."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from varloom.execution import union_all
from varloom.functions import bind, derive, aliased_columns, only_if
from varloom.functions.info import (
    info_numbers,
    is_pass_or_unfiltered,
    add_filter_labels,
)
from varloom.operators.genome import Genome, contig_order
from varloom.operators.ordering import sort_globally

# Maps each FILTER label to the Spark SQL condition under which a record fails. `{KEY}` is a placeholder
# for the numeric value of that INFO key; a record with no such value never fails the rule.
Rules = Mapping[str, str]

# Standard thresholds for germline short variants.
SNP_RULES: Rules = {
    "DP1": "{DP} < 1",
    "QD2": "{QD} < 2.0",
    "QUAL30": "qual < 30.0",
    "SOR3": "{SOR} > 3.0",
    "FS60": "{FS} > 60.0",
    "MQ40": "{MQ} < 40.0",
    "MQRankSum-12.5": "{MQRankSum} < -12.5",
    "ReadPosRankSum-8": "{ReadPosRankSum} < -8.0",
}
INDEL_RULES: Rules = {
    "DP1": "{DP} < 1",
    "QD2": "{QD} < 2.0",
    "QUAL30": "qual < 30.0",
    "FS200": "{FS} > 200.0",
    "ReadPosRankSum-20": "{ReadPosRankSum} < -20.0",
}

_PLACEHOLDER = re.compile(r"\{([A-Za-z_][\w.]*)\}")


def select_variant_type(variants: DataFrame, *types: str) -> DataFrame:
    """Filter normalized variants to the given types."""
    return variants.where(col("variant_type").isin(*types))


def hard_filter(
    variants: DataFrame, snp_rules: Rules = SNP_RULES, indel_rules: Rules = INDEL_RULES
) -> DataFrame:
    """Label normalized SNPs and indels with every rule they fail, in one pass. Other types are dropped."""
    conditions = [*snp_rules.values(), *indel_rules.values()]
    info_keys = sorted(
        {key for condition in conditions for key in _PLACEHOLDER.findall(condition)}
    )
    labels = f"if(variant_type = 'SNP', {_failed_rules_sql(snp_rules, info_keys)}, {_failed_rules_sql(indel_rules, info_keys)})"
    filters = bind(add_filter_labels(labels), info_values=info_numbers(info_keys))
    return derive(select_variant_type(variants, "SNP", "INDEL"), filters=filters)


def _failed_rules_sql(rules: Rules, info_keys: list[str]) -> str:
    """Build SQL for an array with the label of each failed rule. Expects `info_values` in `info_keys` order."""
    labels = []
    for label, condition in rules.items():
        if not re.fullmatch(r"[^;\s'\\]+", label):
            raise ValueError(f"{label!r} cannot be a FILTER label")
        condition_sql = _PLACEHOLDER.sub(
            lambda match: f"info_values[{info_keys.index(match[1])}]", condition
        )
        labels.append(only_if(condition_sql, f"'{label}'"))
    return f"cast(array({', '.join(labels)}) AS array<string>)"


def merge_variants(genome: Genome, *call_sets: DataFrame) -> DataFrame:
    """Union call sets for the same samples and sort by contig order and position. Duplicates are kept."""
    merged = union_all(*call_sets)
    return sort_globally(
        genome.with_contig(merged), *contig_order(), "pos", "record_id"
    ).select(*merged.columns)


def select_passing(variants: DataFrame) -> DataFrame:
    """Drop records that failed a filter. Unfiltered records are kept."""
    return variants.where(is_pass_or_unfiltered())


def count_variants(labelled_variants: DataFrame) -> DataFrame:
    """Return a single row with raw and passing SNP and indel counts."""
    return labelled_variants.agg(
        *aliased_columns(
            snps_raw="count_if(variant_type = 'SNP')",
            snps_pass="count_if(variant_type = 'SNP' AND filters = 'PASS')",
            indels_raw="count_if(variant_type = 'INDEL')",
            indels_pass="count_if(variant_type = 'INDEL' AND filters = 'PASS')",
        )
    )
