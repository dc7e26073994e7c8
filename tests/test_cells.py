"""Test that assigning vectors to cells uses little memory regardless of the number of cells."""

import tracemalloc

import numpy as np
import pyarrow as pa

from marketbars.operators.cells import (
    MAX_CELLS,
    SAMPLE_SIZE,
    _assign_batch_to_cells,
    assign_cells_for_pairs,
)


def test_batch_assignment_does_not_materialize_vector_by_cell_matrix():
    vectors = np.random.default_rng(0).normal(size=(SAMPLE_SIZE, 30))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    days = np.arange(30, dtype=np.int32)
    pivots = vectors[:MAX_CELLS]
    batch = pa.table({"days": [days] * SAMPLE_SIZE, "moves": list(vectors)})
    model = pa.table({"calendar": [days], "pivots": [pivots.ravel()], "probes": [0]})

    tracemalloc.start()
    try:
        assignments = _assign_batch_to_cells(
            batch, model, lambda cosines, *_: cosines > 0.5
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    cosines = vectors @ pivots.T
    assert peak < cosines.nbytes / 8
    assert assignments["cell"].to_pylist() == cosines.argmax(axis=1).tolist()
    assert assignments["reach"].to_pylist() == [
        np.flatnonzero(row).tolist() for row in cosines > 0.5
    ]


def test_probe_selection_for_pairs_does_not_materialize_cell_by_cell_matrix(
    monkeypatch,
):
    monkeypatch.setattr(
        "marketbars.operators.cells._with_cells",
        lambda vectors, fit, select_probes: select_probes,
    )
    select_probes = assign_cells_for_pairs(None, 0.9)
    pivots = np.random.default_rng(0).normal(size=(MAX_CELLS, 300))
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)

    tracemalloc.start()
    try:
        probe_mask = select_probes(pivots[:10] @ pivots.T, pivots, 0)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < MAX_CELLS**2 and (probe_mask == np.eye(10, MAX_CELLS)).all()
