"""A small fully connected network (ReLU hidden layers, sigmoid output) trained data-parallel.

Training follows parameter averaging (McDonald et al. 2010; Zinkevich et
al. 2010): rows are hashed into shards of bounded size, each epoch every
shard runs mini-batch Adam over its own reshuffled rows starting from the
shared weights, and the driver averages weights and optimiser moments by
shard row count.  Only the 121 parameters and their optimiser state travel
between driver and executors.  Shard data is packed once and checkpointed,
so epochs neither reshuffle nor convert it.  After every epoch the state
is written to shared storage, and a restarted fit resumes from the last
finished epoch.

Scoring is a chain of native column expressions (weighted sums,
``greatest(z, 0)``, logistic), so it runs inside whole-stage codegen.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlane.functions.hashing import hash_bits
from statlane.models.pooling import SHARD_RESULT, pooled
from statlane.session import checkpointed
from statlane.sources.versioned import list_names, read_text, write_text

ADAM = {"rate": 1e-3, "beta1": 0.9, "beta2": 0.999, "eps": 1e-7}

#: Most shards that one task trains side by side.
TOGETHER = 8


def init_params(layers: list[int], seed: int) -> list[dict]:
    """Glorot-uniform weights, zero biases."""
    rng = np.random.default_rng(seed)
    params = []
    for fan_in, fan_out in zip(layers[:-1], layers[1:]):
        limit = math.sqrt(6.0 / (fan_in + fan_out))
        params.append({"W": rng.uniform(-limit, limit, size=(fan_in, fan_out)), "b": np.zeros(fan_out)})
    return params


def _flatten(params: list[dict]) -> np.ndarray:
    return np.concatenate([np.concatenate([p["W"].ravel(), p["b"]]) for p in params])


def _unflatten(vec: np.ndarray, layers: list[int]) -> list[dict]:
    out, pos = [], 0
    for fan_in, fan_out in zip(layers[:-1], layers[1:]):
        w = vec[pos:pos + fan_in * fan_out].reshape(fan_in, fan_out)
        pos += fan_in * fan_out
        b = vec[pos:pos + fan_out]
        pos += fan_out
        out.append({"W": w.copy(), "b": b.copy()})
    return out


def local_epochs(
    state: dict, layers: list[int], rows: list[tuple[np.ndarray, np.ndarray]], batch: int, seeds: list,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """One pass of mini-batch Adam over each shard (x, y) of ``rows`` in its own seeded order, from the same state.

    The shards take each step side by side, which costs little more than the
    step of one.  Returns parameters, moments and the number of steps of each.
    """
    sizes = np.array([len(y) for _, y in rows])
    by_size = np.argsort(-sizes, kind="stable")
    x, y = np.zeros((len(rows), sizes.max(), layers[0])), np.zeros((len(rows), sizes.max()))
    share = np.full(y.shape, np.inf)  # rows in the mini-batch; endless where a shorter shard has no row, so that it adds nothing
    for place, k in enumerate(by_size):
        order, n = np.random.default_rng(seeds[k]).permutation(sizes[k]), sizes[k]
        x[place, :n], y[place, :n] = rows[k][0][order], rows[k][1][order]
        share[place, :n] = np.minimum(batch, n - np.arange(n) // batch * batch)
    flat, m, v = (np.tile(np.array(state[name]), (len(rows), 1)) for name in ("params", "m", "v"))
    grad = np.zeros_like(flat)

    def by_layer(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        views, pos = [], 0
        for fan_in, fan_out in zip(layers[:-1], layers[1:]):
            end = pos + fan_in * fan_out
            views.append((values[:, pos:end].reshape(-1, fan_in, fan_out), values[:, None, end : end + fan_out]))
            pos = end + fan_out
        return views

    b1, b2, eps, rate = ADAM["beta1"], ADAM["beta2"], ADAM["eps"], ADAM["rate"]
    t, busy = int(state["t"]), 0
    for start in range(0, sizes.max(), batch):
        if busy != (now := int((sizes > start).sum())):
            busy = now
            params, grads = by_layer(flat[:busy]), by_layer(grad[:busy])
        acts = [x[:busy, start : start + batch]]
        for w, b in params:
            z = acts[-1] @ w + b
            acts.append(np.maximum(z, 0.0) if len(acts) < len(params) else 1.0 / (1.0 + np.exp(-z)))
        delta = ((acts[-1][:, :, 0] - y[:busy, start : start + batch]) / share[:busy, start : start + batch])[:, :, None]
        for i in range(len(params) - 1, -1, -1):
            np.matmul(acts[i].transpose(0, 2, 1), delta, out=grads[i][0])
            np.sum(delta, axis=1, keepdims=True, out=grads[i][1])
            if i:
                delta = (delta @ params[i][0].transpose(0, 2, 1)) * (acts[i] > 0)
        t += 1
        g = grad[:busy]
        m[:busy] = b1 * m[:busy] + (1 - b1) * g
        v[:busy] = b2 * v[:busy] + (1 - b2) * g * g
        flat[:busy] -= rate * math.sqrt(1 - b2 ** t) / (1 - b1 ** t) * m[:busy] / (np.sqrt(v[:busy]) + eps)
    place = np.argsort(by_size)
    return [(flat[p], m[p], v[p], math.ceil(n / batch)) for p, n in zip(place, sizes)]


def _trainer(state: dict, layers: list[int], batch: int, seed: int, epoch: int):
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [row for some in batches for row in zip(some["shard"], some["x"], some["y"])]
        if not held:
            return
        rows = [(np.frombuffer(x).reshape(-1, layers[0]), np.frombuffer(y)) for _, x, y in held]
        found = local_epochs(state, layers, rows, batch, [[seed, epoch, int(shard)] for shard, _, _ in held])
        # Row-weighted parameters and Adam moments, then the row count and the steps taken.
        yield pd.DataFrame({"vals": [
            np.concatenate([flat * len(y), m * len(y), v * len(y), [len(y), steps]]).tolist()
            for (_, y), (flat, m, v, steps) in zip(rows, found)
        ]})

    return train


def _packed(shard: pd.DataFrame) -> pd.DataFrame:
    """One row for a shard: its features and labels in order of the key, as bytes of doubles."""
    shard = shard.sort_values("key", kind="mergesort")
    x, y = np.array(shard["x"].tolist(), dtype=float), shard["y"].to_numpy(dtype=float)
    return pd.DataFrame({"shard": shard["shard"].iloc[:1], "x": [x.tobytes()], "y": [y.tobytes()]})


def prepare_shards(rows: DataFrame, key: str, features: str, label: str, shard_rows: int, seed: int) -> DataFrame:
    """Hash rows into shards of about ``shard_rows`` rows, one packed row each, checkpointed with some in each partition."""
    n = rows.count()
    shards = max(1, math.ceil(n / shard_rows))
    keyed = rows.select(
        F.col(key).cast("long").alias("key"), F.col(features).alias("x"), F.col(label).cast("double").alias("y"),
        F.pmod(hash_bits(seed, F.col(key), stream="shard"), F.lit(shards)).cast("int").alias("shard"),
    )
    packed = keyed.groupBy("shard").applyInPandas(_packed, "shard int, x binary, y binary")
    # Tasks fill the cluster before they take more shards each.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = min(shards, cores * math.ceil(shards / (TOGETHER * cores)))
    return checkpointed(packed.repartitionById(tasks, F.pmod("shard", F.lit(tasks))))


def fit(
    rows: DataFrame, key: str, features: str, label: str, layers: list[int], state_dir: str,
    epochs: int = 100, batch: int = 10, seed: int = 1, shard_rows: int = 50_000,
) -> list[dict]:
    """Train the network on ``rows``; resumes from the last epoch saved in ``state_dir``."""
    spark = rows.sparkSession
    done = [n for n in list_names(spark, state_dir) if n.startswith("epoch_") and n.endswith(".json")]
    if done:
        state = json.loads(read_text(spark, f"{state_dir}/{sorted(done)[-1]}"))
    else:
        init = _flatten(init_params(layers, seed))
        state = {"epoch": 0, "params": init.tolist(), "m": [0.0] * len(init), "v": [0.0] * len(init), "t": 0}
    if state["epoch"] >= epochs:
        return _unflatten(np.array(state["params"]), layers)
    shards = prepare_shards(rows, key, features, label, shard_rows, seed)
    for epoch in range(state["epoch"], epochs):
        sums, maxima = pooled(shards.mapInPandas(_trainer(state, layers, batch, seed, epoch), SHARD_RESULT))
        size = (len(sums) - 2) // 3
        total = sums[-2]
        state = {
            "epoch": epoch + 1,
            "params": (sums[:size] / total).tolist(),
            "m": (sums[size:2 * size] / total).tolist(),
            "v": (sums[2 * size:3 * size] / total).tolist(),
            "t": int(state["t"] + maxima[-1]),
        }
        write_text(spark, f"{state_dir}/epoch_{epoch + 1:05d}.json", json.dumps(state))
    return _unflatten(np.array(state["params"]), layers)


def params_table(spark, params: list[dict]) -> DataFrame:
    """One row per parameter: layer (1-based), unit, input (-1 for the bias) and weight."""
    rows = []
    for li, p in enumerate(params, start=1):
        fan_in, fan_out = p["W"].shape
        for u in range(fan_out):
            for i in range(fan_in):
                rows.append((li, u, i, float(p["W"][i, u])))
            rows.append((li, u, -1, float(p["b"][u])))
    return spark.createDataFrame(rows, "layer int, unit int, input int, weight double")


def params_from_table(rows: list, layers: list[int]) -> list[dict]:
    params = [{"W": np.zeros((a, b)), "b": np.zeros(b)} for a, b in zip(layers[:-1], layers[1:])]
    for r in rows:
        p = params[r["layer"] - 1]
        if r["input"] < 0:
            p["b"][r["unit"]] = r["weight"]
        else:
            p["W"][r["input"], r["unit"]] = r["weight"]
    return params


def with_probability(df: DataFrame, params: list[dict], features: str, out: str) -> DataFrame:
    """Add ``out``: the forward pass as native expressions, one projection per layer."""
    width = params[0]["W"].shape[0]
    current = F.col(features)
    cols = [current[i] for i in range(width)]
    staged = df
    for li, p in enumerate(params):
        fan_in, fan_out = p["W"].shape
        units = []
        for u in range(fan_out):
            acc = F.lit(float(p["b"][u]))
            for i in range(fan_in):
                acc = acc + cols[i] * F.lit(float(p["W"][i, u]))
            last = li == len(params) - 1
            units.append(F.lit(1.0) / (F.lit(1.0) + F.exp(-acc)) if last else F.greatest(acc, F.lit(0.0)))
        name = f"_layer{li + 1}"
        staged = staged.withColumn(name, F.array(*units))
        cols = [F.col(name)[u] for u in range(fan_out)]
    layer_cols = [f"_layer{i + 1}" for i in range(len(params))]
    return staged.withColumn(out, cols[0]).drop(*layer_cols)
