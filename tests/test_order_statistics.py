import math
import statistics
import sys

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators.order_statistics import RankSpec, exact_medians, values_at_ranks
from riskloom.runtime.local import create_local_dataframe


def test_medians_are_exact_for_pathological_distributions(spark):
    rng, size = np.random.default_rng(1), 30_000
    pdf = pd.DataFrame(
        {
            "normal": rng.normal(size=size),
            "hot_value": np.where(rng.random(size) < 1 / 3, 0.5, rng.random(size)),
            "two_values": np.repeat([-1.0, 4.0], size // 2),
            "all_magnitudes": 10.0 ** rng.uniform(-300, 300, size),
            "adjacent_doubles": 1e9 + rng.integers(0, 10_000, size) * np.spacing(1e9),
            "nested_clusters": 1
            + 10.0 ** -rng.integers(3, 16, size) * rng.random(size),
            "with_gaps": np.where(
                rng.random(size) < 0.4, np.nan, rng.exponential(size=size)
            ),
        }
    )
    medians = exact_medians(spark.createDataFrame(pdf).repartition(5), list(pdf))
    assert medians == pdf.median().to_dict()


def test_medians_handle_edge_cases(table):
    max_float = sys.float_info.max
    edge_cases_df = table(
        "even bigint, nothing double, huge double, tiny double, zeros double",
        (1, None, max_float, 5e-324, -0.0),
        (2, math.nan, max_float, 5e-324, 0.0),
        (3, None, max_float, 5e-324, -0.0),
        (10, None, -max_float, 5e-324, 0.0),
        (None, None, None, None, None),
    )
    expected = {
        "even": 2.5,
        "nothing": None,
        "huge": max_float,
        "tiny": 5e-324,
        "zeros": 0.0,
    }
    assert exact_medians(edge_cases_df, edge_cases_df.columns) == expected


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=12)
)
def test_values_at_ranks_match_sorted_order(spark, values):
    df = create_local_dataframe(spark, [(value,) for value in values], "v double")
    result = values_at_ranks(
        df, {"v": RankSpec("v", [str(rank + 1) for rank in range(len(values))])}
    )
    assert result["v"].by_rank == dict(enumerate(sorted(values), start=1))


def test_preserves_64_bit_integer_precision(table):
    values = [2**63 - 1 - offset for offset in range(7)] + [-(2**63), -(2**63) + 1]
    result = values_at_ranks(
        table("v bigint", *values), {"v": RankSpec("v", ["2", "n - 4"])}
    )
    assert result == {"v": (9, {2: -(2**63) + 1, 5: statistics.median_low(values)})}


def test_rejects_input_that_changes_between_passes(spark):
    nondeterministic_df = spark.range(1000).selectExpr(
        "double(unix_micros(current_timestamp()) + id) AS v"
    )
    with pytest.raises(RuntimeError, match="changed between two passes"):
        exact_medians(nondeterministic_df, ["v"])
