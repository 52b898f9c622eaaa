import numpy as np
import pytest

from quarry.llm.whitening import fit_whitening, to_steps, whiten


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, 0.5) for r in rows], "vec_id long, embedding array<double>, component int, n double").repartition(5)


def test_equals_an_eigenvalue_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(700, 40)) @ rng.normal(size=(40, 40)) * np.geomspace(1, 30, 40)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0]), (902, []), (903, [float("nan")] * 40), (904, [None] * 40), (905, [float("inf")] * 40), (3, rows[3][1])]
    got = whiten(table(spark, rows + odd)).toPandas()
    assert len(got) == 701 * 32 and got.n.eq(701).all() and set(got.vec_id) == set(range(700))

    steps = [[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in [*vectors.tolist(), rows[3][1]]]
    sums = [sum(c) for c in zip(*steps)]
    exact = [sum((701 * c - s) ** 2 for c, s in zip(row, sums)) for row in steps]
    centred = np.array([[(701 * c - s) / 701 for c, s in zip(row, sums)] for row in steps])
    variances, components = np.linalg.eigh(centred.T @ centred / 701)
    variances, components = variances[::-1], components[:, ::-1]
    want = centred @ components[:, :32] / np.sqrt(variances[:32])
    wide = got[got.vec_id != 3].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = np.delete(want, [3, 700], axis=0)
    assert np.allclose(wide * np.sign((wide * want).sum(0)), want, atol=1e-7)
    assert got.groupby("vec_id").deviation.first().tolist() == exact[:700]
    assert np.allclose(got[got.vec_id == 5].explained, variances[:32] / variances.sum(), rtol=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_small_components_keep_their_digits(spark):
    """Variances 10^14 apart: squaring the rows would lose the small one."""
    rng = np.random.default_rng(4)
    own = rng.permutation(np.arange(2000)) - 1000
    rows = [(i, [float(a) * 1e7, float(a) * 1e7 + float(b)]) for i, (a, b) in enumerate(zip(own, rng.normal(size=2000)))]
    fit = fit_whitening(table(spark, rows).select("embedding"))
    steps = to_steps(np.array([v for _, v in rows]))
    apart = fit.apply(steps)
    assert fit.variances[0] / fit.variances[1] > 1e13
    assert np.abs(apart.T @ apart / 2000 - np.eye(2)).max() < 1e-4


def test_few_equal_and_huge_vectors(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, [1.0, 2.0])] * 4)).count() == 0
    line = whiten(table(spark, [(i, [float(i), 2.0 * i, 0.0]) for i in range(9)])).toPandas()
    assert len(line) == 9 and line.component.eq(1).all() and line.explained[0] == pytest.approx(1)
    huge = whiten(table(spark, [(i, [i * 1e15, -1e300, float(i % 3)]) for i in range(9)])).toPandas()
    assert huge[huge.vec_id != 4].deviation.isna().all() and huge[huge.vec_id == 4].deviation.eq(0).all()
