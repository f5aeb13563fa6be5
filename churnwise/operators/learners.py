"""Small numpy learners for one bounded table of customers: trees on binned values, elastic-net logistic.

Spark runs many of these fits side by side, one per task. A fitted model is a dictionary of
arrays, so it can be stored as a table row and applied to any number of customers. A missing
value counts as larger than all others in trees and as the mean in the logistic model.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

BINS = 64  # most distinct split points per predictor, at quantiles of the training rows
NODES_AT_ONCE = 256  # whose possible splits are compared together

Model = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -500, 500)))


def binned(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin numbers per row and predictor, and the split points (predictors x bins - 1, filled up with infinity)."""
    edges = np.full((x.shape[1], BINS - 1), np.inf)
    codes = np.empty(x.shape, np.uint8)
    for j, column in enumerate(x.T):
        known = np.unique(column[~np.isnan(column)])
        middle = (known[1:] + known[:-1]) / 2
        if len(middle) >= BINS:
            middle = np.unique(np.quantile(column[~np.isnan(column)], np.linspace(0, 1, BINS + 1)[1:-1]))
        edges[j, : len(middle)] = middle
        codes[:, j] = np.searchsorted(middle, column)
    return codes, edges


def best_splits(
    codes: np.ndarray,
    slot: np.ndarray,
    row: np.ndarray,
    stats: list[np.ndarray],
    total: np.ndarray,
    chosen: np.ndarray,
    some: np.ndarray,
    score: Callable[[np.ndarray], np.ndarray],
    allowed: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The predictor, the bin and the gain of the best split of ``some`` nodes; ``slot`` counts from the first of them."""
    among = np.full(some[-1] - some[0] + 1, -1)
    among[some - some[0]] = np.arange(len(some))
    if len(some) < len(among):
        own = np.flatnonzero(among.take(slot) >= 0)
        slot, row, stats = among.take(slot.take(own)), row.take(own), [s.take(own) for s in stats]
    total, chosen = total[:, some], chosen[some]
    nodes, width = chosen.shape
    below = np.empty((len(stats), nodes, width, BINS))
    first_code, first_bin = row * codes.shape[1], slot * BINS
    for j in range(width):
        cell = codes.ravel().take(first_code + chosen[:, j].take(slot)) + first_bin
        for i, s in enumerate(stats):
            below[i, :, j] = np.bincount(cell, s, nodes * BINS).reshape(nodes, BINS)
    below = below.cumsum(axis=3)[..., :-1]
    above = total[:, :, None, None] - below
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = score(below) + score(above) - score(total)[:, None, None]
    gains[~(allowed(below) & allowed(above)) | np.isnan(gains)] = -np.inf
    gains = gains.reshape(nodes, -1)
    best, each = gains.argmax(axis=1), np.arange(nodes)
    return chosen[each, best // (BINS - 1)], best % (BINS - 1), gains[each, best]


def halves_in_order(slot: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The order that sorts entries by (slot, right) and keeps that of equal ones; ``slot`` is sorted."""
    starts = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]]) if len(slot) else np.arange(0)
    sizes = np.diff(np.r_[starts, len(slot)])
    rights = np.r_[0, np.cumsum(right)]
    before = rights[:-1] - np.repeat(rights[starts], sizes)  # entries of the right half before each one in its node
    lefts = sizes - (rights[starts + sizes] - rights[starts])
    at = np.where(right, np.repeat(starts + lefts, sizes) + before, np.arange(len(slot)) - before)
    order = np.empty(len(slot), np.int64)
    order[at] = np.arange(len(slot))
    return order


def grow(
    codes: np.ndarray,
    row: np.ndarray,
    tree: np.ndarray,
    stats: np.ndarray,
    score: Callable[[np.ndarray], np.ndarray],
    allowed: Callable[[np.ndarray], np.ndarray],
    columns: Callable[[int], np.ndarray],
    splittable: Callable[[np.ndarray], np.ndarray],
    max_depth: int,
    min_gain: float,
) -> tuple[Model, np.ndarray]:
    """Grow trees level by level; also the leaf of each entry.

    Entry i is training row ``row[i]`` in ``tree[i]`` with the sums ``stats[:, i]``. A split is the
    one with the highest gain in ``score`` whose halves are both ``allowed``. ``columns(n)`` draws
    the predictors to look at for n nodes; only ``splittable`` nodes are looked at. Entries are kept
    in the order of their nodes, so that a level is searched in parts that fit the processor's cache.
    """
    node, nodes = tree.copy(), int(tree.max()) + 1
    active = np.argsort(tree, kind="stable")  # entries in nodes that may still be split
    slot, row, stats = tree[active], row[active], [s[active] for s in stats]
    first, parts = 0, {"feature": [], "bin": [], "left": [], "total": [], "gain": []}
    for depth in range(max_depth + 1):
        total = np.stack([np.bincount(slot, s, nodes) for s in stats])
        feature, at, gain, left = np.full(nodes, -1), np.zeros(nodes, np.int64), np.zeros(nodes), np.full(nodes, -1)
        if depth < max_depth and len(active):
            chosen = columns(nodes)
            looked_at = np.flatnonzero(splittable(total))
            found = np.full(nodes, -1)
            for start in range(0, len(looked_at), NODES_AT_ONCE):
                some = looked_at[start : start + NODES_AT_ONCE]
                low, high = np.searchsorted(slot, [some[0], some[-1] + 1])
                number = slot[low:high] - some[0]
                found[some], at[some], gain[some] = best_splits(
                    codes, number, row[low:high], [s[low:high] for s in stats], total, chosen, some, score, allowed)
            split = (gain > 1e-9) & (gain >= min_gain) & (found >= 0)
            feature[split] = found[split]
            left[split] = first + nodes + 2 * np.arange(split.sum())
        for name, values in zip(parts, (feature, at, left, total, gain)):
            parts[name].append(values)
        going = np.flatnonzero(left.take(slot) >= 0)
        slot = slot.take(going)
        right = codes.ravel().take(row.take(going) * codes.shape[1] + feature.take(slot)) > at.take(slot)
        child = left.take(slot) + right
        node[active.take(going)] = child
        order = halves_in_order(slot, right)
        first, nodes = first + nodes, 2 * int((left >= 0).sum())
        if not nodes:
            break
        slot, going = child.take(order) - first, going.take(order)
        active, row, stats = active.take(going), row.take(going), [s.take(going) for s in stats]
    return {name: np.concatenate(values, axis=-1) for name, values in parts.items()}, node


def finished(trees: list[Model], values: list[np.ndarray], edges: np.ndarray, roots: list[int]) -> Model:
    """One model from grown trees; ``importance`` shares out the gains of all splits."""
    shift = np.repeat(np.cumsum([0] + [len(t["feature"]) for t in trees[:-1]]), [len(t["feature"]) for t in trees])
    feature, at, left, gain = (np.concatenate([t[c] for t in trees]) for c in ("feature", "bin", "left", "gain"))
    inner = feature >= 0
    importance = np.bincount(feature[inner], gain[inner], len(edges))
    return {
        "feature": feature,
        "threshold": np.where(inner, edges[feature, at], 0.0),
        "left": np.where(inner, left + shift, -1),
        "value": np.concatenate(values),
        "roots": np.array(roots),
        "importance": importance / max(importance.sum(), 1e-300),
    }


def single_leaf(width: int, value: float) -> Model:
    """What a fit without rows gives."""
    leaf = {"feature": [-1], "threshold": [0.0], "left": [-1], "value": [value], "roots": [0], "importance": [0.0] * width}
    return {name: np.array(values) for name, values in leaf.items()}


def tree_sums(model: Model, x: np.ndarray) -> np.ndarray:
    """The sum of all trees' leaf values per row of ``x``."""
    feature, threshold, left = model["feature"].astype(np.int64), model["threshold"], model["left"].astype(np.int64)
    total = np.zeros(len(x))
    for root in model["roots"].astype(np.int64):
        node = np.full(len(x), root)
        open_rows = np.arange(len(x))
        while len(open_rows := open_rows[feature[node[open_rows]] >= 0]):
            at = node[open_rows]
            node[open_rows] = left[at] + ~(x[open_rows, feature[at]] <= threshold[at])
        total += model["value"][node]
    return total


def random_forest(x: np.ndarray, y: np.ndarray, params: dict, seed: int) -> Model:
    """Class-balanced forest: bootstrap rows, Gini gain, a fresh draw of predictors for every node.

    ``min_samples_leaf`` and ``min_samples_split`` count rows as drawn, each on its own.
    """
    rng = np.random.default_rng(seed)
    n, width = x.shape
    if not n:
        return single_leaf(width, 0.5)
    looked_at = max(1, int(np.sqrt(width) if params["max_features"] == "sqrt" else np.log2(width)))
    share = np.array([n / (2 * max(1, n - y.sum())), n / (2 * max(1, y.sum()))])[y]
    codes, edges = binned(x)
    trees, values, roots, size = [], [], [], 0
    for start in range(0, int(params["n_estimators"]), 16):  # so many trees grow at once
        count = min(16, int(params["n_estimators"]) - start)
        drawn = np.stack([np.bincount(rng.integers(0, n, n), minlength=n) for _ in range(count)])
        tree, row = np.nonzero(drawn)
        times = drawn[tree, row].astype(float)
        stats = np.stack([times * share[row] * y[row], times * share[row] * (1 - y[row]), times])
        grown, _ = grow(
            codes, row, tree, stats,
            score=lambda s: (s[0] ** 2 + s[1] ** 2) / (s[0] + s[1]),
            allowed=lambda s: s[2] >= int(params["min_samples_leaf"]),
            columns=lambda nodes: rng.random((nodes, width)).argsort(axis=1)[:, :looked_at],
            splittable=lambda s: (s[2] >= max(int(params["min_samples_split"]), 2 * int(params["min_samples_leaf"]))) & (s[0] > 0) & (s[1] > 0),
            max_depth=int(params["max_depth"]),
            min_gain=0.0,
        )
        trees.append(grown)
        values.append(grown["total"][0] / np.maximum(grown["total"][0] + grown["total"][1], 1e-300))
        roots += range(size, size + count)
        size += len(grown["feature"])
    return finished(trees, values, edges, roots)


def penalised(gradient: np.ndarray, alpha: float) -> np.ndarray:
    return np.sign(gradient) * np.maximum(np.abs(gradient) - alpha, 0.0)


def boosted_trees(x: np.ndarray, y: np.ndarray, params: dict, seed: int) -> Model:
    """Log-loss boosting by second-order gains; positives weigh n_0 / n_1.

    A leaf's value is ``-penalised(G, reg_alpha) / (H + reg_lambda)`` times the learning rate, for the
    sums G and H of first and second derivatives. A split must gain at least ``gamma`` and leave
    H >= 1 on both sides. Rows and predictors are drawn once per tree.
    """
    rng = np.random.default_rng(seed)
    n, width = x.shape
    if not n:
        return single_leaf(width, 0.0)
    alpha, reg_lambda, rate = (float(params[p]) for p in ("reg_alpha", "reg_lambda", "learning_rate"))
    weight = np.where(y == 1, (n - y.sum()) / max(1, y.sum()), 1.0)
    looked_at = max(1, int(float(params["colsample_bytree"]) * width))
    codes, edges = binned(x)
    margin, trees, values, roots, size = np.zeros(n), [], [], [], 0
    for _ in range(int(params["n_estimators"])):
        p = sigmoid(margin)
        taken = weight * (rng.random(n) < float(params["subsample"]))
        columns = np.sort(rng.permutation(width)[:looked_at])
        grown, leaf = grow(
            codes, np.arange(n), np.zeros(n, np.int64), np.stack([taken * (p - y), taken * p * (1 - p)]),
            score=lambda s: penalised(s[0], alpha) ** 2 / (s[1] + reg_lambda),
            allowed=lambda s: s[1] >= 1.0,
            columns=lambda nodes: np.broadcast_to(columns, (nodes, looked_at)),
            splittable=lambda s: s[1] > 1.999,  # both halves need 1
            max_depth=int(params["max_depth"]),
            min_gain=float(params["gamma"]),
        )
        value = -rate * penalised(grown["total"][0], alpha) / (grown["total"][1] + reg_lambda)
        margin += value[leaf]
        trees.append(grown)
        values.append(value)
        roots.append(size)
        size += len(value)
    return finished(trees, values, edges, roots)


def logistic_regression(x: np.ndarray, y: np.ndarray, params: dict, seed: int = 0) -> Model:
    """Class-balanced elastic-net logistic regression on z-scores.

    Minimises ``C * sum_i w_i * logloss_i + l1_ratio * |b|_1 + (1 - l1_ratio) / 2 * |b|^2`` by Newton
    steps, each solved coordinate by coordinate. A constant predictor gets 0.
    """
    C, l1 = float(params["C"]), float(params["l1_ratio"])
    n = len(x)
    known = ~np.isnan(x)
    mean = np.where(known, x, 0).sum(axis=0) / np.maximum(known.sum(axis=0), 1)
    scale = np.sqrt((np.where(known, x - mean, 0) ** 2).sum(axis=0) / np.maximum(known.sum(axis=0), 1))
    scale[scale <= 1e-12 * np.abs(mean)] = 0.0
    a = np.hstack([np.ones((n, 1)), z_scores(x, mean, scale)])
    weight = C * np.array([n / (2 * max(1, n - y.sum())), n / (2 * max(1, y.sum()))])[y]
    free = np.r_[False, scale > 0]
    b = np.zeros(a.shape[1])

    def loss(b: np.ndarray) -> float:
        return weight @ np.logaddexp(0, np.where(y == 1, -1, 1) * (a @ b)) + l1 * np.abs(b[1:]).sum() + (1 - l1) / 2 * b[1:] @ b[1:]

    for _ in range(100):
        p = sigmoid(a @ b)
        gradient = a.T @ (weight * (p - y)) + (1 - l1) * np.r_[0, b[1:]]
        hessian = (a * (weight * np.maximum(p * (1 - p), 1e-10))[:, None]).T @ a + np.diag(np.r_[0, np.full(len(b) - 1, 1 - l1)])
        new = b.copy()
        for _ in range(1000):
            before = new.copy()
            for j in np.flatnonzero(free | (np.arange(len(b)) == 0)):
                pull = gradient[j] + hessian[j] @ (new - b) - hessian[j, j] * new[j]
                new[j] = -penalised(pull, l1 if j else 0.0) / max(hessian[j, j], 1e-300)
            if np.abs(new - before).max() < 1e-10:
                break
        step, start = 1.0, loss(b)
        while step > 1e-10 and loss(b + step * (new - b)) > start:
            step /= 2
        moved = step * (new - b)
        b = b + moved
        if np.abs(moved).max() < 1e-9:
            break
    return {"mean": mean, "scale": scale, "coefficients": b}


def z_scores(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.nan_to_num(np.where(scale > 0, (x - mean) / np.where(scale > 0, scale, 1.0), 0.0))


LEARNERS = {"logistic_regression": logistic_regression, "random_forest": random_forest, "boosted_trees": boosted_trees}


def probabilities(family: str, model: Model, x: np.ndarray) -> np.ndarray:
    """The probability of class 1 per row of ``x``."""
    if family == "logistic_regression":
        b = model["coefficients"]
        return sigmoid(b[0] + z_scores(x, model["mean"], model["scale"]) @ b[1:])
    total = tree_sums(model, x)
    return total / len(model["roots"]) if family == "random_forest" else sigmoid(total)
