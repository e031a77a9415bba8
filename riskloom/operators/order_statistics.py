"""Order statistics (k-th smallest values and medians) computed without sorting or shuffling the rows.

Spark's exact ``median`` buffers every distinct value of a column in one task. Instead, each pass here builds a
histogram, and the next pass subdivides only the bucket containing the target rank. Only bucket counts are
shuffled, and one bucket per target rank is collected to the driver. All columns share each pass, and duplicate
values only speed up convergence: columns of small integers take one pass, most others two or three, and the
worst case is six.
"""

import statistics
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.sql import array_of, literal, nan_to_null_exprs
from riskloom.runtime.local import create_local_dataframe

# The value range is unknown on the first pass, so use 64 buckets per power of two. Doubles span about 2,100
# powers of two, starting at 2 ** -1074, which bounds the bucket count for any input.
_LOGARITHMIC_BUCKET = "if(value = 0, 0, if(value < 0, -1, 1) * floor(64 * (1075 + log2(abs(double(value))))))"
_LINEAR_BUCKET = "floor(4096 * ((value - low) / (high - low)))"

K = TypeVar("K", bound=Hashable)


class RankSpec(NamedTuple):
    """A SQL value expression and its 1-based target ranks, as SQL that may reference the non-null count ``n``."""

    value: str
    ranks: Sequence[str]


class RankedValues(NamedTuple):
    """The non-null count of an expression and its values at the target ranks."""

    n_values: int
    by_rank: dict[int, float]


class _RankSearch(NamedTuple):
    """A target rank and the bucket known to contain it."""

    name: Hashable
    rank: int
    bucket: Row


def _explode_series(df: DataFrame, specs: Sequence[RankSpec]) -> DataFrame:
    values_expr = array_of(spec.value for spec in specs)
    return df.selectExpr(f"posexplode({values_expr}) AS (position, value)").filter(
        "value IS NOT NULL"
    )


def _locate_rank_buckets(
    long_df: DataFrame, bucket_expr: str, specs: Sequence[RankSpec]
) -> list[Row]:
    """Return each target rank's bucket: bounds ``low``/``high`` and in-bucket counts ``below``/``above`` the rank."""
    histogram_df = long_df.groupBy("position", F.expr(f"{bucket_expr} AS bucket")).agg(
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("count(*) AS size"),
    )
    window = (
        "PARTITION BY position ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    cumulative_df = histogram_df.selectExpr(
        "*",
        f"sum(size) OVER ({window} CURRENT ROW) AS upto",
        f"sum(size) OVER ({window} UNBOUNDED FOLLOWING) AS n",
    )
    rank_arrays = [array_of(spec.ranks) for spec in specs]
    ranks_expr = (
        rank_arrays[0]
        if len(set(rank_arrays)) == 1
        else f"{array_of(rank_arrays)}[position]"
    )
    return (
        cumulative_df.selectExpr("*", f"explode({ranks_expr}) AS rank")
        .selectExpr(
            "position",
            "n",
            "rank",
            "low",
            "high",
            "rank - 1 - (upto - size) AS below",
            "upto - rank AS above",
        )
        .filter("below >= 0 AND above >= 0")
        .collect()
    )


def _refine_searches(
    df: DataFrame, specs: Mapping[K, RankSpec], searches: Sequence[_RankSearch]
) -> list[_RankSearch]:
    """Narrow every search to a sub-bucket in a single pass."""
    sub_specs = [
        RankSpec(specs[name].value, [literal(bucket.below + 1)])
        for name, _, bucket in searches
    ]
    lows, highs = (
        array_of(literal(search.bucket[bound]) for search in searches)
        for bound in ("low", "high")
    )
    long_df = _explode_series(df, sub_specs).selectExpr(
        "*", f"{lows}[position] AS low", f"{highs}[position] AS high"
    )
    refined = sorted(
        _locate_rank_buckets(
            long_df.filter("low <= value AND value <= high"), _LINEAR_BUCKET, sub_specs
        )
    )
    if [sub_bucket.n for sub_bucket in refined] != [
        bucket.below + 1 + bucket.above for _, _, bucket in searches
    ]:
        raise RuntimeError("The table changed between two passes; materialize it first")
    return [
        search._replace(bucket=sub_bucket)
        for search, sub_bucket in zip(searches, refined)
    ]


def _resolve_bucket_value(bucket: Row, slack: float) -> float | None:
    """Return a value within ``slack`` ranks of the target, or None if the bucket needs further refinement."""
    if bucket.low == bucket.high or bucket.below <= slack:
        return bucket.low
    return bucket.high if bucket.above <= slack else None


def values_at_ranks(
    df: DataFrame,
    specs: Mapping[K, RankSpec],
    rank_error: float = 0.0,
    only_with_gaps: bool = False,
) -> dict[K, RankedValues]:
    """Return the values at each spec's target ranks, ranking in ascending order.

    The value expressions must be all double or all bigint, and ``df`` must return the same rows on every pass.
    A search stops early once its rank error, relative to the non-null count, is within ``rank_error``.
    With ``only_with_gaps``, expressions with no nulls are skipped after the first pass.
    """
    results = {name: RankedValues(0, {}) for name in specs}
    if not specs:
        return results
    names = list(specs)
    target_specs = list(specs.values())
    first_pass_specs = target_specs + [RankSpec("0", ["1"])] * only_with_gaps
    buckets = _locate_rank_buckets(
        _explode_series(df, first_pass_specs), _LOGARITHMIC_BUCKET, first_pass_specs
    )
    if only_with_gaps:
        n_rows = max((bucket.n for bucket in buckets), default=0)
        buckets = [bucket for bucket in buckets if bucket.n < n_rows]
    results |= {
        names[bucket.position]: RankedValues(bucket.n, {}) for bucket in buckets
    }
    searches = [
        _RankSearch(names[bucket.position], bucket.rank, bucket) for bucket in buckets
    ]
    while True:
        for name, rank, bucket in searches:
            results[name].by_rank[rank] = _resolve_bucket_value(
                bucket, slack=rank_error * results[name].n_values
            )
        searches = [
            search
            for search in searches
            if results[search.name].by_rank[search.rank] is None
        ]
        if not searches:
            return results
        searches = _refine_searches(df, specs, searches)


def _compute_medians(
    df: DataFrame,
    cols: Sequence[str],
    rank_error: float = 0.0,
    only_with_gaps: bool = False,
) -> list[tuple[str, int, float | None]]:
    exprs = nan_to_null_exprs(df)
    specs = {
        name: RankSpec(f"double({exprs[name]})", ["(n + 1) div 2", "n div 2 + 1"])
        for name in cols
    }
    results = values_at_ranks(df, specs, rank_error, only_with_gaps)
    return [
        (name, n, statistics.mean(by_rank.values()) if n else None)
        for name, (n, by_rank) in results.items()
    ]


def exact_medians(
    df: DataFrame, cols: Sequence[str], only_with_gaps: bool = False
) -> dict[str, float | None]:
    """Return the exact median of each column's non-missing values, averaging the middle two for an even count.

    With ``only_with_gaps``, columns with no missing values map to None and are skipped after the first pass.
    """
    return {
        name: median
        for name, _, median in _compute_medians(df, cols, only_with_gaps=only_with_gaps)
    }


def approx_medians(
    df: DataFrame, cols: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Return each column's exact ``n_observed`` and its approximate median, within a relative ``rank_error``.

    The number of passes doesn't grow with table size, and no task has to merge a sketch from every partition.
    """
    schema = "column_name string, n_observed bigint, approx_median double"
    return create_local_dataframe(
        df.sparkSession, _compute_medians(df, cols, rank_error), schema
    )
