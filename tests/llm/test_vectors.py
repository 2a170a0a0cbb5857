"""Vector operators against all pairs, on made-up vectors with unusable ones among them."""

import numpy as np
import pytest
from eventide.llm.sign_hashing import near_duplicate_vectors


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(1)
    found = random.standard_normal((900, 16))
    found[100:400] = found[0] + 0.1 * random.standard_normal((300, 16))
    found[400:450] = found[1]
    rows = [(i, v.tolist()) for i, v in enumerate(found)]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")] * 16), (903, [0.0] * 16), (904, [])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), found


def test_links_match_all_pairs(vectors):
    table, found = vectors
    units = found / np.linalg.norm(found, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(900)
    while True:
        new = np.array([min([label[i], *label[linked[i]]]) for i in range(900)])
        if (new == label).all():
            break
        label = new
    rows = {r.vec_id: r for r in near_duplicate_vectors(table, recall=0.999999).collect()}
    assert len(rows) == 905
    assert all((rows[i].n_links, rows[i].component_id) == (linked[i].sum(), label[i]) for i in range(900))
    assert all((rows[i].n_links, rows[i].component_id, rows[i].kept) == (0, i, True) for i in range(900, 905))
