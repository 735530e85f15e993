"""Equal-width histograms against numpy.histogram."""

import numpy as np
import pytest

from keyday.operators.histogram import equal_width_histogram

INPUTS = [
    [0, 1, 2, 3, 1999],
    [13, 16, 17],
    [5, 5, 5],
    [0.0, 0.001, 0.5, 0.5, 0.999, 1.0],
    [round(x / 1000, 3) for x in range(0, 1000, 7)],
    list(np.random.default_rng(7).integers(0, 2000, 500)),
    [0.1 * i for i in range(51)],
]


@pytest.mark.parametrize("values", INPUTS)
def test_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = equal_width_histogram(df, "x", 50).orderBy("bin").collect()
    counts, edges = np.histogram(np.array(values, dtype=float), bins=50)
    assert [r.cnt for r in got] == list(counts)
    assert [r.bin_lo for r in got] == pytest.approx(list(edges[:-1]), abs=0)
    assert [r.bin_hi for r in got] == pytest.approx(list(edges[1:]), abs=0)
    assert sum(r.cnt for r in got) == len(values)


def test_nulls_dropped_and_empty(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    got = equal_width_histogram(df, "x", 50).orderBy("bin").collect()
    assert len(got) == 50 and all(r.cnt == 0 for r in got)
    assert got[0].bin_lo == 0.0 and got[-1].bin_hi == 1.0
