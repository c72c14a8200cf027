import numpy as np
import pandas as pd
import pytest
from statlane.sources import samples


def test_samples_are_reproducible_and_split_independent(spark):
    a = samples.draw(spark, "normal", 2000, seed=3, partitions=1).orderBy("row_id").toPandas()
    b = samples.draw(spark, "normal", 2000, seed=3, partitions=7).orderBy("row_id").toPandas()
    c = samples.draw(spark, "normal", 2000, seed=4).orderBy("row_id").toPandas()
    assert a["value"].tolist() == b["value"].tolist()
    assert a["value"].tolist() != c["value"].tolist()
    assert abs(a["value"].mean()) < 0.1 and abs(a["value"].std() - 1) < 0.1


@pytest.mark.parametrize("name,cdf", [
    ("exponential", lambda v: 1 - np.exp(-v)),
    ("uniform", lambda v: np.clip(v, 0, 1)),
])
def test_sample_ks_distance(spark, name, cdf):
    n = 5000
    v = np.sort(samples.draw(spark, name, n, seed=11).select("value").toPandas()["value"].to_numpy())
    f = cdf(v)
    ks = max((np.arange(1, n + 1) / n - f).max(), (f - np.arange(n) / n).max())
    assert ks < 1.63 / np.sqrt(n)
