"""Deterministic exact-size sampling and class weights.

A sample consists of the rows with the lowest seeded hashes of their keys. Only the cutoff hash is computed,
so rows are neither sorted nor shuffled, and the result is independent of row order and partitioning.
Keys must be unique; distinct 64-bit keys never produce a hash collision.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from riskloom.functions.sql import Scalar, literal, quoted
from riskloom.operators.columns import drop_missing_rows
from riskloom.operators.order_statistics import RankSpec, values_at_ranks
from riskloom.operators.ordering import with_row_number

SEED = 42
# Label columns with more distinct values than this are rejected by default.
MAX_CLASSES = 1000


def class_sizes(
    df: DataFrame, label: str, max_classes: int = MAX_CLASSES
) -> dict[Scalar, int]:
    """Return the row count of each class, sorted by label. Rows with a missing label are ignored.

    Raises ``ValueError`` instead of truncating if there are more than ``max_classes`` classes.
    """
    sizes = (
        drop_missing_rows(df, [label])
        .groupBy(quoted(label))
        .count()
        .take(max_classes + 1)
    )
    if len(sizes) > max_classes:
        raise ValueError(
            f"{label} has over {max_classes} values, too many for a class label; see max_classes"
        )
    return dict(sorted(sizes))


def _class_case_expr(
    label: str, values_by_class: Mapping[Scalar, Scalar], dtype: str
) -> str:
    cases = " ".join(
        f"WHEN {literal(name)} THEN {literal(value)}"
        for name, value in values_by_class.items()
    )
    return (
        f"{dtype}(CASE {quoted(label)} {cases} END)"
        if values_by_class
        else f"{dtype}(NULL)"
    )


def _seeded_hash_expr(key: str, seed: int) -> str:
    return f"xxhash64({seed}, {quoted(key)})"


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert via the decimal string to avoid floating-point error, so 0.2 of 15 rows is exactly 3."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction lies between 0 and 1, unlike {fraction}")
    return Fraction(str(fraction))


def class_quotas(sizes: Mapping[Scalar, int], fraction: float) -> dict[Scalar, int]:
    """Allocate ``floor(fraction * n)`` rows to classes by largest remainder. Ties resolve to the smallest label."""
    total = sum(sizes.values())
    sample_size = math.floor(_to_exact_fraction(fraction) * total)
    quotas = {name: sample_size * size // total for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(sample_size * sizes[name] % total), name)
    )
    for name in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def mark_stratified_sample(
    df: DataFrame,
    key: str,
    label: str,
    fraction: float = 0.2,
    seed: int = SEED,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Add ``class_quota`` and an ``in_sample`` flag that is true for exactly that many rows of each class."""
    hash_expr = _seeded_hash_expr(key, seed)
    quotas = class_quotas(class_sizes(df, label, max_classes), fraction)
    specs = {
        name: RankSpec(
            f"if({quoted(label)} = {literal(name)}, {hash_expr}, NULL)",
            [literal(quota)],
        )
        for name, quota in quotas.items()
    }
    cutoffs = {
        name: result.by_rank.get(quotas[name])
        for name, result in values_at_ranks(df, specs).items()
    }
    return df.selectExpr(
        "*",
        f"{_class_case_expr(label, quotas, 'bigint')} AS class_quota",
        f"coalesce({hash_expr} <= {_class_case_expr(label, cutoffs, 'bigint')}, false) AS in_sample",
    )


def stratified_sample(
    df: DataFrame,
    key: str,
    label: str,
    fraction: float = 0.2,
    seed: int = SEED,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Sample exactly ``floor(fraction * n)`` rows, preserving class proportions."""
    marked_df = mark_stratified_sample(df, key, label, fraction, seed, max_classes)
    return marked_df.filter("in_sample").drop("class_quota", "in_sample")


def mark_holdout(
    df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: ``holdout`` for ``n_holdout = ceil(test_fraction * n)`` rows, ``train`` for the rest."""
    hash_expr = _seeded_hash_expr(key, seed)
    ratio = _to_exact_fraction(test_fraction)
    size_expr = f"(CAST(n AS decimal(19)) * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    result = values_at_ranks(df, {key: RankSpec(hash_expr, [size_expr])})[key]
    n_holdout, cutoff = next(iter(result.by_rank.items()), (0, None))
    return df.selectExpr(
        "*",
        f"if({hash_expr} <= {literal(cutoff)}, 'holdout', 'train') AS split",
        f"bigint({n_holdout}) AS n_holdout",
    )


def holdout_split(
    df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split into disjoint training and holdout DataFrames using ``mark_holdout``."""
    marked_df = mark_holdout(df, key, test_fraction, seed)
    train_df, holdout_df = (
        marked_df.filter(f"split = '{split}'") for split in ("train", "holdout")
    )
    return train_df.drop("split", "n_holdout"), holdout_df.drop("split", "n_holdout")


def assign_folds(
    df: DataFrame, key: str, label: str, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign each key a 1-based stratified ``fold``. Fold sizes differ by at most one, overall and per class.

    Only the keys go through a distributed sort by class and hash; folds are then assigned round-robin.
    """
    hashed_df = df.selectExpr(
        quoted(key),
        f"{quoted(label)} AS _class",
        f"{_seeded_hash_expr(key, seed)} AS _draw",
    )
    numbered_df = with_row_number(hashed_df, ["_class", "_draw"], "_place")
    return numbered_df.selectExpr(quoted(key), f"int(_place % {n_folds}) + 1 AS fold")


def with_balanced_weights(
    df: DataFrame, label: str, name: str = "weight", max_classes: int = MAX_CLASSES
) -> DataFrame:
    """Add a weight column of ``n / (n_classes * class_size)``, so every class has the same total weight."""
    sizes = class_sizes(df, label, max_classes)
    weights = {
        value: sum(sizes.values()) / (len(sizes) * size)
        for value, size in sizes.items()
    }
    return df.selectExpr(
        "*", f"{_class_case_expr(label, weights, 'double')} AS {quoted(name)}"
    )
