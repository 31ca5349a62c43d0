"""Past scores, the provider network and comorbidity rules against plain computations.

Visits and claims written here are made up for the test.
"""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from rafline.operators.network import provider_network


def dense_network(visits):
    """Patients, neighbours and influence of each provider from the full matrix of shared patients."""
    patients = defaultdict(set)
    for patient, provider in visits:
        patients[provider].add(patient)
    names = sorted(patients)
    shared = np.array([[len(patients[a] & patients[b]) if a != b else 0 for b in names] for a in names], float)
    total, n = shared.sum(0), len(names)
    steps = np.where(total > 0, shared / np.where(total > 0, total, 1), 1 / n)
    influence = np.linalg.solve(np.eye(n) - 0.85 * steps, np.full(n, 0.15 / n))
    return {a: (len(patients[a]), int((shared[i] > 0).sum()), influence[i]) for i, a in enumerate(names)}


@pytest.mark.parametrize("listed", [50, 2])
def test_network_equals_a_dense_solution(spark, listed):
    rng = random.Random(2)
    visits = [(f"p{rng.randrange(60)}", f"h{int(40 * rng.random() ** 2)}") for _ in range(150)]
    visits += [("everywhere", f"h{i}") for i in range(0, 40, 3)] + [("alone", "x"), ("alone too", "y")] + visits[:20]
    got = {r.PRVDR_NUM: tuple(r)[1:] for r in provider_network(spark.createDataFrame(visits, "patient string, provider string"), listed=listed).collect()}
    want = dense_network(visits)
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert all(abs(got[k][2] - v[2]) <= 1e-3 * v[2] for k, v in want.items())
    assert abs(sum(v[2] for v in got.values()) - 1) < 1e-3


def test_providers_without_shared_patients(spark):
    rows = provider_network(spark.createDataFrame([("a", "x"), ("b", "y"), ("b", "y")], "patient string, provider string")).collect()
    assert [(r.patients, r.linked_providers, r.influence) for r in rows] == [(1, 0, 0.5)] * 2
    assert provider_network(spark.createDataFrame([], "patient string, provider string")).count() == 0
