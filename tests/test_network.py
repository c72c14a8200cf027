import numpy as np
from pyspark.sql import functions as F

from statlane.models import network


def test_network_shards_side_by_side_train_as_each_alone():
    rng, layers = np.random.default_rng(3), [4, 3, 2, 1]
    start = network._flatten(network.init_params(layers, 1))
    state = {"params": start, "m": 0 * start, "v": 0 * start, "t": 0}
    rows = [(rng.normal(size=(n, 4)), (rng.random(n) > 0.5).astype(float)) for n in (7, 25, 1, 20)]
    together = network.local_epochs(state, layers, rows, 10, [[1, k] for k in range(4)])
    for k, (shard, found) in enumerate(zip(rows, together)):
        alone = network.local_epochs(state, layers, [shard], 10, [[1, k]])[0]
        assert found[3] == alone[3] == -(-len(shard[1]) // 10)
        for a, b in zip(found[:3], alone[:3]):
            np.testing.assert_allclose(a, b, rtol=1e-9, atol=1e-12)


def test_network_rows_are_packed_once_for_all_epochs(spark):
    rows = spark.range(100).select("id", F.array(F.col("id") * 1.0, F.lit(2.0)).alias("x"), (F.col("id") % 2).alias("y"))
    shards = network.prepare_shards(rows, "id", "x", "y", 10, 1).collect()
    values = np.concatenate([np.frombuffer(r["x"]).reshape(-1, 2) for r in shards])
    assert len(shards) == 10 and sorted(values[:, 0]) == list(range(100)) and (values[:, 1] == 2).all()


def test_shards_fill_idle_cores_before_they_share_a_task(spark):
    rows = spark.range(100).select("id", F.array(F.col("id") * 1.0).alias("x"), (F.col("id") % 2).alias("y"))
    cores = spark.sparkContext.defaultParallelism
    assert network.prepare_shards(rows, "id", "x", "y", 10, 1).rdd.getNumPartitions() == min(10, cores)
