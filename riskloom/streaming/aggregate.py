"""Streaming aggregation for rollup specs, supporting every aggregate function except median.

Structured Streaming doesn't support distinct counts, and a set of values per key could grow without bound. Columns
that need a distinct count are added to the grouping key instead. State holds one fixed-size row of partial
aggregates per key and value, pre-aggregated before the shuffle, and each key's rows are merged into features on read.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quoted
from riskloom.operators.aggregate import spec_features
from riskloom.operators.columns import drop_missing_rows, nan_to_null

# Maps each aggregate function to its required partial aggregates and the SQL template that merges them.
_MERGE_EXPRESSIONS = {
    "min": (("min",), "double(min({min}))"),
    "max": (("max",), "double(max({max}))"),
    "mean": (("sum", "count"), "double(try_divide(sum({sum}), sum({count})))"),
    "sum": (("sum",), "double(coalesce(sum({sum}), 0))"),
    "count": (("count",), "sum({count})"),
    "nunique": ((), "count(DISTINCT {column})"),
}


@dataclass(frozen=True)
class StreamingRollup:
    """A two-phase ``aggregate_by_spec``: ``partials`` runs on the stream and ``features`` merges its stored output."""

    key: str
    spec: Mapping[str, Sequence[str]]

    def __post_init__(self) -> None:
        if unsupported := {
            fn for functions in self.spec.values() for fn in functions
        } - set(_MERGE_EXPRESSIONS):
            raise ValueError(
                f"A stream cannot keep the {', '.join(sorted(unsupported))} in bounded state"
            )

    @property
    def partial_keys(self) -> list[str]:
        """The grouping columns of the partial aggregates."""
        return [
            self.key,
            *(col for col, functions in self.spec.items() if "nunique" in functions),
        ]

    def partials(self, stream: DataFrame) -> DataFrame:
        """Compute partial aggregates over the stream."""
        partial_spec = {
            col: [
                partial_fn
                for fn in functions
                for partial_fn in _MERGE_EXPRESSIONS[fn][0]
            ]
            for col, functions in self.spec.items()
        }
        grouped = drop_missing_rows(nan_to_null(stream), [self.key]).groupBy(
            *map(quoted, self.partial_keys)
        )
        return grouped.agg(
            *(
                F.expr(f"{partial_fn}({quoted(col)}) AS {quoted(name)}")
                for name, (col, partial_fn) in spec_features(partial_spec).items()
            )
        )

    def features(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row of features per key."""

        def build_merge_expr(col: str, fn: str) -> str:
            partial_fns, template = _MERGE_EXPRESSIONS[fn]
            return template.format(
                column=quoted(col),
                **{
                    partial_fn: quoted(f"{col}_{partial_fn}")
                    for partial_fn in partial_fns
                },
            )

        return partials.groupBy(quoted(self.key)).agg(
            *(
                F.expr(f"{build_merge_expr(*source)} AS {quoted(name)}")
                for name, source in spec_features(self.spec).items()
            )
        )
