"""Agreement scores against a direct NumPy computation from the contingency table."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from lodestar.plans import houses


def _scores(truth, cluster):
    t = pd.Series(truth).astype(str)
    c = pd.Series(cluster).astype(str)
    table = pd.crosstab(t, c).to_numpy().astype(float)
    n = table.sum()
    a, b = table.sum(axis=1), table.sum(axis=0)

    def comb2(x):
        return x * (x - 1) / 2

    expected = comb2(a).sum() * comb2(b).sum() / comb2(n)
    ari = (comb2(table).sum() - expected) / ((comb2(a).sum() + comb2(b).sum()) / 2 - expected)
    nz = table > 0
    mi = (table[nz] / n * np.log(n * table[nz] / np.outer(a, b)[nz])).sum()
    ha = -(a / n * np.log(a / n)).sum()
    hb = -(b / n * np.log(b / n)).sum()
    emi = 0.0
    for ai in a:
        for bj in b:
            for k in range(int(max(1, ai + bj - n)), int(min(ai, bj)) + 1):
                logp = (
                    math.lgamma(ai + 1) + math.lgamma(bj + 1) + math.lgamma(n - ai + 1) + math.lgamma(n - bj + 1)
                    - math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(ai - k + 1) - math.lgamma(bj - k + 1)
                    - math.lgamma(n - ai - bj + k + 1)
                )
                emi += k / n * math.log(n * k / (ai * bj)) * math.exp(logp)
    ami = (mi - emi) / ((ha + hb) / 2 - emi)
    h = mi / ha if ha else 1.0
    cpl = mi / hb if hb else 1.0
    return ari, ami, h, cpl, 2 * h * cpl / (h + cpl)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_cluster_agreement_matches_numpy(spark, request, which):
    root = request.getfixturevalue(which)
    h = pd.read_parquet(os.path.join(root, "houses.parquet")).dropna(subset=["neighborhood", "zipcode"])
    want = _scores(h.neighborhood, h.zipcode)
    got = houses.cluster_agreement(spark, root).first()
    np.testing.assert_allclose([got["ari"], got["ami"], got["homogeneity"], got["completeness"], got["v_measure"]], want, rtol=1e-9, atol=1e-12)
