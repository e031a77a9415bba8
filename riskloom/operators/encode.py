"""Categorical encoders for string columns. Values are matched exactly and sorted by code point."""

import itertools
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import literal, quoted
from riskloom.operators.columns import feature_columns, rename_features, text_columns
from riskloom.operators.fitted import FittedStep
from riskloom.operators.ordering import with_row_number
from riskloom.operators.profile import category_cardinality, category_counts
from riskloom.runtime.concurrency import run_concurrently
from riskloom.runtime.scratch import materialize

# Columns up to this cardinality are one-hot encoded; higher-cardinality columns are label encoded.
MAX_ONE_HOT_LEVELS = 15
# Query planning is very slow on wider tables, so larger vocabularies are rejected by default.
MAX_INDICATORS = 20_000

# Not allowed in column names: control characters, and the start of a ${variable}, which Spark SQL would substitute.
_INVALID_NAME_CHARS = re.compile(r"[\x00-\x1f]|\$(?=\{)")


def _make_names_unique(
    names: Iterable[str], normalize: Callable[[str], str] = str
) -> list[str]:
    """Append ``#2``, ``#3``, etc. to duplicate names, comparing them after applying ``normalize``."""
    seen = {}
    for name in names:
        candidates = itertools.chain(
            [name], (f"{name}#{suffix}" for suffix in itertools.count(2))
        )
        unique_name = next(
            candidate for candidate in candidates if normalize(candidate) not in seen
        )
        seen[normalize(unique_name)] = unique_name
    return list(seen.values())


@dataclass
class OneHotEncoder(FittedStep):
    """Replaces string columns with one 0/1 feature ``<column>_<value>`` per level, placed after the other columns.

    Nulls and values not in ``levels`` are encoded as all zeros. Column names match feature names where Spark
    allows; on a case-insensitive collision, the later one gets a suffix. Use ``feature_columns`` for the exact names.
    """

    levels: Mapping[str, Sequence[str]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_cols = feature_columns(dataset, exclude=self.levels)
        indicators = [
            (name, value) for name, values in self.levels.items() for value in values
        ]
        encoded_df = dataset.selectExpr(
            *map(quoted, passthrough_cols.values()),
            *(
                f"int({quoted(name)} <=> {literal(value)})"
                for name, value in indicators
            ),
        )
        features = _make_names_unique(
            [*passthrough_cols, *(f"{name}_{value}" for name, value in indicators)]
        )
        columns = _make_names_unique(
            (_INVALID_NAME_CHARS.sub("_", name) for name in features), str.casefold
        )
        return rename_features(encoded_df, dict(zip(features, columns)))

    def indicator_columns(self, encoded_df: DataFrame) -> dict[str, dict[str, str]]:
        """Map each source column to the ``feature_columns`` of its indicators in this encoder's output."""
        features = list(feature_columns(encoded_df).items())
        indicators = iter(
            features[len(features) - sum(map(len, self.levels.values())) :]
        )
        return {
            name: dict(itertools.islice(indicators, len(values)))
            for name, values in self.levels.items()
        }


@dataclass
class LabelEncoder(FittedStep):
    """Replaces string columns in place with integer codes; nulls and unseen values map to null.

    Each column has a materialized ``value`` to ``code`` lookup table. Spark broadcasts it if its files are small
    enough and shuffles it otherwise, so the vocabulary does not need to fit in memory.
    """

    codes: Mapping[str, DataFrame]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for name, codes_df in self.codes.items():
            lookup_df = codes_df.toDF("_value", "_code")
            dataset = (
                dataset.join(lookup_df, F.col(quoted(name)) == F.col("_value"), "left")
                .withColumn(name, F.col("_code"))
                .drop("_value", "_code")
            )
        return dataset


@dataclass
class CardinalityEncoder(FittedStep):
    """One-hot encodes low-cardinality string columns and label encodes the rest."""

    one_hot: OneHotEncoder
    label: LabelEncoder

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.one_hot.transform(self.label.transform(dataset))


@dataclass(frozen=True)
class Vocabulary:
    """Value counts for each string column, sorted by value."""

    counts: Mapping[str, Mapping[str, int]]

    def modes(self) -> dict[str, str | None]:
        """Return each column's mode, or None if it has no values. Ties resolve to the smallest value."""
        return {
            name: max(counts, key=counts.get, default=None)
            for name, counts in self.counts.items()
        }

    def encoder(self, drop_first: bool = False) -> OneHotEncoder:
        """Build a one-hot encoder, optionally dropping each column's smallest value."""
        return OneHotEncoder(
            {
                name: list(counts)[int(drop_first) :]
                for name, counts in self.counts.items()
            }
        )


def fit_vocabulary(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    max_indicators: int = MAX_INDICATORS,
) -> Vocabulary:
    """Compute value counts for ``cols`` (default: all string columns) in a single pass.

    Raises ``ValueError`` instead of truncating if the total vocabulary size exceeds ``max_indicators``.
    """
    counts = {name: {} for name in (text_columns(df) if cols is None else cols)}
    levels = (
        category_counts(df, list(counts)).take(max_indicators + 1) if counts else []
    )
    if len(levels) > max_indicators:
        raise ValueError(
            f"Over {max_indicators} values are too many; use label_encode or raise max_indicators"
        )
    for name, value, n_rows in sorted(levels):
        counts[name][value] = n_rows
    return Vocabulary(counts)


def fit_one_hot(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    drop_first: bool = False,
    max_indicators: int = MAX_INDICATORS,
) -> OneHotEncoder:
    """Fit a one-hot encoder using ``fit_vocabulary``, optionally dropping each column's smallest value."""
    return fit_vocabulary(df, cols, max_indicators).encoder(drop_first)


def one_hot(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    max_indicators: int = MAX_INDICATORS,
) -> DataFrame:
    """One-hot encode string columns."""
    return fit_one_hot(df, cols, max_indicators=max_indicators).transform(df)


def one_hot_drop_first(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    max_indicators: int = MAX_INDICATORS,
) -> DataFrame:
    """One-hot encode string columns, dropping the indicator for each column's smallest value."""
    return fit_one_hot(
        df, cols, drop_first=True, max_indicators=max_indicators
    ).transform(df)


def label_codes(df: DataFrame, col: str) -> DataFrame:
    """Materialize a lookup table from each distinct non-null ``value`` to its 0-based ``code`` in sorted order."""
    distinct_df = df.select(F.col(quoted(col)).alias("value")).dropna().distinct()
    return materialize(with_row_number(distinct_df, ["value"], "code"))


def label_encode(df: DataFrame, col: str) -> DataFrame:
    """Label encode a column in place as 0 to k-1 in sorted value order, preserving nulls."""
    return LabelEncoder({col: label_codes(df, col)}).transform(df)


def fit_by_cardinality(
    df: DataFrame, max_levels: int = MAX_ONE_HOT_LEVELS
) -> CardinalityEncoder:
    """Fit one-hot encoding for string columns with cardinality up to ``max_levels``, label encoding for the rest."""
    cardinalities = dict(category_cardinality(df).collect())
    one_hot_cols = [
        name for name, count in cardinalities.items() if count <= max_levels
    ]
    label_cols = [name for name in cardinalities if name not in one_hot_cols]
    one_hot_encoder, *lookup_dfs = run_concurrently(
        df.sparkSession,
        partial(fit_one_hot, df, one_hot_cols),
        *(partial(label_codes, df, col) for col in label_cols),
    )
    return CardinalityEncoder(
        one_hot_encoder, LabelEncoder(dict(zip(label_cols, lookup_dfs)))
    )


def encode_by_cardinality(
    df: DataFrame, max_levels: int = MAX_ONE_HOT_LEVELS
) -> DataFrame:
    """One-hot encode string columns with cardinality up to ``max_levels`` and label encode the rest."""
    return fit_by_cardinality(df, max_levels).transform(df)
