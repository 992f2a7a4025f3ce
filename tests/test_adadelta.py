import math
from collections import Counter

import pytest

from geodemand.plans import models
from tests.compare import run_query, collect_sorted_rows
from tests.stops import stopped_at_write


def reference_gradient(weights, counts):
    """Compute the gradient by naive backpropagation, one row and one connection at a time."""
    gradient = Counter()
    for row in counts.itertuples():
        scaled_month = (row.call_month - 6.5) / 3.5
        inputs = {
            "call_month": scaled_month,
            f"call_type={row.call_type}": 1,
            f"station_name={row.station_name}": 1,
        }
        pre_activations, activations = Counter(), {}
        for (layer, source, target), weight in sorted(weights.items()):
            activation = (
                inputs.get(source, 0)
                if layer == 1
                else max(pre_activations[layer - 1, source], 0)
            )
            activations[layer, source] = 1 if source == "bias" else activation
            pre_activations[layer, target] += weight * activations[layer, source]
        deltas = Counter(
            {
                (3, "out"): 2
                * (pre_activations[3, "out"] - row.occurrences)
                / len(counts)
            }
        )
        for (layer, source, target), weight in sorted(weights.items(), reverse=True):
            gradient[layer, source, target] += (
                deltas[layer, target] * activations[layer, source]
            )
            deltas[layer - 1, source] += (
                deltas[layer, target]
                * weight
                * (pre_activations[layer - 1, source] > 0)
            )
    return gradient


@pytest.fixture(scope="module")
def uninterrupted(spark, odd_city):
    return collect_sorted_rows(models.continue_network_training(spark, odd_city))


def test_twenty_steps_match_reference_implementation(odd_city, uninterrupted):
    weights = {
        row[:3]: row[3]
        for row in run_query(odd_city, "FROM net_weights").itertuples(index=False)
    }
    counts = run_query(odd_city, "FROM counts")
    avg_sq_grad = Counter()
    avg_sq_update = Counter()
    for _ in range(20):
        for edge, grad in reference_gradient(weights, counts).items():
            avg_sq_grad[edge] = 0.99 * avg_sq_grad[edge] + 0.01 * grad**2
            update = (
                -grad
                * math.sqrt(avg_sq_update[edge] + 1e-8)
                / math.sqrt(avg_sq_grad[edge] + 1e-8)
            )
            avg_sq_update[edge] = 0.99 * avg_sq_update[edge] + 0.01 * update**2
            weights[edge] += update
    assert {row[:3]: row[3] for row in uninterrupted} == pytest.approx(
        weights, abs=1e-12
    )


def test_resuming_from_checkpoint_produces_same_weights(
    spark, odd_city, uninterrupted, tmp_path
):
    with stopped_at_write(3):
        models.continue_network_training(spark, odd_city, str(tmp_path))
    checkpoint_files = sorted((tmp_path / "training_state/batch=10").iterdir())
    assert (
        collect_sorted_rows(
            models.continue_network_training(spark, odd_city, str(tmp_path))
        )
        == uninterrupted
    )
    assert sorted((tmp_path / "training_state/batch=10").iterdir()) == checkpoint_files
