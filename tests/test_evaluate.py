import math

import numpy as np
import pandas as pd
import pytest
from riskloom.queries import models
from tests.support import pairwise_auc, rows, run_sql


@pytest.fixture
def scores():
    rng, n_rows = np.random.default_rng(11), 20_000
    labels = 1 * (rng.random(n_rows) < 0.1)
    return pd.DataFrame(
        {
            "label": labels,
            "smooth": rng.normal(labels),
            "coarse": rng.normal(labels).round(),
            "mostly_zero": np.where(
                rng.random(n_rows) < 0.9 - 0.1 * labels,
                0.0,
                rng.exponential(1e-9, n_rows),
            ),
            "outliers": np.where(rng.random(n_rows) < 0.01, 1e300, rng.normal(-labels)),
            "separating": labels + rng.random(n_rows),
            "constant": 1.0,
            "nothing": np.nan,
        }
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_auc_matches_exact_auc_for_each_loan_feature(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    loans = run_sql(
        "SELECT bureau.*, target FROM bureau JOIN application_train USING (sk_id_curr)",
        data_dir,
    ).to_pandas()
    estimates = models.approx_roc_auc(spark, data_dir).collect()
    assert len(estimates) == 8
    for feature, n_positive, n_negative, auc in estimates:
        labels = loans.target[loans[feature].notna()]
        assert (n_positive, n_negative) == (labels.sum(), len(labels) - labels.sum())
        assert auc == pytest.approx(
            pairwise_auc(loans.target, loans[feature]), abs=0.005
        )
