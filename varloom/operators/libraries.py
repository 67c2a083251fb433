"""Estimate the proper-pair insert size range and the unpaired penalty of each sample's library.

The model places a proper pair's mate anywhere in the insert size range, and any other mate anywhere in
the genome. `unpaired_penalty` is the resulting likelihood ratio, expressed in alignment score units.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from varloom.functions import derive, aliased_columns

LIBRARY_COLUMNS = ["min_insert", "max_insert", "unpaired_penalty"]

_NUM_QUANTILES = 200
# The insert size range extends at most this many interquartile ranges beyond the quartiles.
_OUTLIER_FENCE_FACTOR = 4


@dataclass(frozen=True)
class InsertSizeSettings:
    """The minimum number of pairs needed to fit a library, and the defaults for libraries with fewer.

    Insert sizes are capped at `longest`, which bounds the histogram used to compute the quantiles.
    """

    min_pairs: int = 25
    min_insert: int = 1
    max_insert: int = 1000
    unpaired_penalty: int = 17
    longest: int = 100_000

    @property
    def unlearned(self) -> dict[str, str]:
        return dict(
            zip(
                LIBRARY_COLUMNS,
                [
                    f"{self.min_insert}L",
                    f"{self.max_insert}L",
                    str(self.unpaired_penalty),
                ],
            )
        )


def fit_libraries(
    pairs: DataFrame,
    genome_length: int,
    settings: InsertSizeSettings = InsertSizeSettings(),
) -> DataFrame:
    """Estimate library parameters, returning one row per sample.

    `pairs` has one row per read pair. `is_sure` flags confident pairs, which have an `insert` size if inward-facing.
    The fitted range covers the `facing_pairs`, excluding outliers and the most extreme 1%, padded by half
    an interquartile range at each end. Samples with too few such pairs get the defaults and `is_learned` false.
    """
    quantile_levels = ", ".join(
        str(i / _NUM_QUANTILES) for i in range(_NUM_QUANTILES + 1)
    )
    quantiles = f"percentile(if(insert IS NULL, NULL, least(insert, {settings.longest})), array({quantile_levels}))"
    sample_stats = pairs.groupBy("sample_name").agg(
        *aliased_columns(
            pairs="count(*)",
            sure_pairs="count_if(is_sure)",
            facing_pairs="count(insert)",
            levels=quantiles,
        )
    )
    q1 = f"levels[{_NUM_QUANTILES // 4}]"
    q3 = f"levels[{3 * _NUM_QUANTILES // 4}]"
    odds = f"(proper + 1) / (sure_pairs - proper + 1) * {2 * genome_length}D / (max_insert - min_insert + 1)"
    fitted = derive(
        sample_stats,
        is_learned=f"facing_pairs >= {max(settings.min_pairs, 1)}",
        median_insert=f"levels[{_NUM_QUANTILES // 2}]",
        spread=f"{q3} - {q1}",
        fence=f"array({q1} - {_OUTLIER_FENCE_FACTOR} * spread, {q3} + {_OUTLIER_FENCE_FACTOR} * spread)",
        usual=f"filter(slice(levels, 2, {_NUM_QUANTILES - 1}), size -> size BETWEEN fence[0] AND fence[1])",
        min_insert="floor(greatest(array_min(usual) - spread / 2, fence[0], 1))",
        max_insert="floor(least(array_max(usual) + spread / 2, fence[1]))",
        proper="facing_pairs * size(filter(levels, size -> size BETWEEN min_insert AND max_insert)) / size(levels)",
        unpaired_penalty=f"int(greatest(round(log(4, {odds})), 1))",
    )
    library_exprs = {
        name: f"if(is_learned, {name}, {default})"
        for name, default in settings.unlearned.items()
    }
    summary_columns = [
        "sample_name",
        "pairs",
        "sure_pairs",
        "facing_pairs",
        "is_learned",
        "median_insert",
    ]
    return fitted.select(*summary_columns, *aliased_columns(**library_exprs))
