"""Histogram gradient-boosted regression trees for one small training set.

This helper fits one squared-error ensemble on the rows of one site, target
and seed inside a Spark task; Spark distributes the many fits. Trees grow
depth-wise on per-feature quantile bins with an L2 leaf penalty of 1, rows
and features are sampled per tree, and every tree is returned as node rows
so models can be stored, reloaded and applied as ordinary tables.
"""

from __future__ import annotations

import numpy as np

LEAF = -1
L2 = 1.0


def _cuts(x: np.ndarray, max_bins: int) -> np.ndarray:
    """Up to ``max_bins - 1`` distinct cut points at quantiles of ``x``."""
    uniq = np.unique(x)
    if len(uniq) <= max_bins:
        return uniq[:-1]
    qs = np.quantile(x, np.linspace(0, 1, max_bins + 1)[1:-1])
    return np.unique(qs)


def fit(x: np.ndarray, y: np.ndarray, seed: int, n_trees: int, max_depth: int, learning_rate: float,
        subsample: float, colsample: float, max_bins: int):
    """Fit an ensemble; return (base_score, node rows).

    Node rows are tuples (tree, node, feature_index, threshold, left, right,
    value, gain), with feature_index -1 and the leaf value on leaves.
    """
    n, p = x.shape
    rng = np.random.default_rng(seed)
    cuts = [_cuts(column, max_bins) for column in np.sort(x.T, axis=1)]  # sorted columns give quantiles faster
    # The bins of all features stand side by side, each feature with as many as it has.
    ends = np.cumsum([len(c) + 1 for c in cuts])
    starts, width = np.r_[0, ends[:-1]], int(ends[-1])
    feature_of = np.repeat(np.arange(p), ends - starts)
    cut_after = np.concatenate([np.r_[c, np.nan] for c in cuts])
    by_feature = np.stack([np.searchsorted(cuts[f], x[:, f], side="left") + starts[f] for f in range(p)])
    bins, all_bins, rows = np.ascontiguousarray(by_feature.T), by_feature.ravel(), np.arange(n)
    base = float(y.mean())
    pred = np.full(n, base)
    trees = []
    n_cols = max(1, int(round(colsample * p)))
    # A histogram cell holds its number of rows and its summed gradient in one float:
    # whole multiples of `unit` plus whole gradient steps, which no sum of n rows mixes up.
    bits = int(n).bit_length()
    unit, most_steps = 2.0 ** (52 - bits), 2.0 ** (51 - 2 * bits)
    to_units = 1.5 * 2.0 ** 52 * unit  # added and taken away again, it rounds to whole units
    # Large arrays are made once, as fresh memory costs more than the sums in it.
    cells, weights, at_bin = np.empty((n, p), np.int64), np.empty((n, p)), np.empty(n, np.int64)
    room = np.empty((6, 0))
    # Where a row goes from each node: its bin of one feature is compared with a cut. Leaves keep their rows.
    most_nodes = min(2 ** (max_depth + 1), 2 * n + 1)
    stay = np.arange(most_nodes), np.zeros(most_nodes, np.int64), np.full(most_nodes, width)
    for t in range(n_trees):
        chosen = rng.random(n) < subsample
        if not chosen.any():
            chosen[:] = True
        unused = np.ones(p, bool)
        unused[rng.choice(p, n_cols, replace=False)] = False
        grad = np.where(chosen, pred - y, 0.0)
        step = (np.abs(grad).max() or 1.0) / most_steps
        packed = np.rint(grad / step) + unit
        where = np.zeros(n, dtype=np.int64)  # the node of each row, rows not chosen included
        next_node, feature_start, last_left = (a.copy() for a in stay)
        levels, first, k_nodes, parents = [], 0, 1, None  # nodes are numbered level by level
        keep = np.flatnonzero(chosen)
        totals = packed.take(keep).sum(keepdims=True)  # of the nodes to count
        while k_nodes and len(levels) < max_depth and width > p:  # if no feature varies, the tree stays a single leaf
            # Of two siblings only the smaller one is counted; the other is the parent less it.
            n_counted = len(totals)
            if parents is not None:
                place = np.full(first + k_nodes, -1)
                place[first + counted] = np.arange(n_counted) * width
                at = place.take(where, mode="clip")
                keep = np.flatnonzero((at >= 0) & chosen)
            cell, weight = cells[:len(keep)], weights[:len(keep)]
            bins.take(keep, axis=0, out=cell, mode="clip")
            if n_counted > 1:
                cell += at.take(keep)[:, None]
            weight[:] = packed.take(keep)[:, None]
            found = np.bincount(cell.ravel(), weights=weight.ravel(), minlength=n_counted * width).reshape(-1, width)
            # Sums up to each bin. Every feature's bins add up to the node's total, which the next one starts without.
            found[:, starts[1:]] -= totals[:, None]
            if room.shape[1] < k_nodes * width:
                room = np.empty((6, k_nodes * width))
            hist, g, h, g_right, h_right = room[:5, :k_nodes * width].reshape(5, k_nodes, width)
            np.cumsum(found, axis=1, out=hist[:n_counted])
            if parents is not None:
                np.subtract(parents, hist[:n_counted], out=hist[n_counted:])
            # Rows, in units, and gradient steps up to each bin; with no row on one side, the gain is exactly 0.
            np.add(hist, to_units, out=h)
            h -= to_units
            np.subtract(hist, h, out=g)
            g_tot, h_tot = g[:, -1:].copy(), h[:, -1:] + L2 * unit
            np.subtract(g_tot, g, out=g_right)
            np.subtract(h_tot, h, out=h_right)
            h += L2 * unit
            for s, r in ((g, h), (g_right, h_right)):
                s *= s
                s /= r
            g += g_right
            for f in np.flatnonzero(unused):
                g[:, starts[f]:ends[f]] = 0.0
            # The counted nodes stand first, then their siblings; `order` has the place of each node.
            order = np.zeros(1, np.int64) if parents is None else np.argsort(np.r_[counted, counted ^ 1])
            best = np.argmax(g, axis=1)[order]
            gain = (g[order, best] - (g_tot ** 2 / h_tot).ravel()[order]) * (unit * step ** 2)
            feature = feature_of[best]
            split = np.flatnonzero((gain > 1e-12) & (best < ends[feature] - 1))
            left = np.full(k_nodes, -1)
            left[split] = first + k_nodes + 2 * np.arange(len(split))
            inner = np.zeros(k_nodes, bool)
            inner[split] = True
            levels.append((np.where(inner, feature, LEAF), np.where(inner, cut_after[best], 0.0), left,
                           np.where(inner, left + 1, -1), np.where(inner, gain, 0.0)))
            at_split = first + split
            next_node[at_split], feature_start[at_split], last_left[at_split] = left[split], feature[split] * n, best[split]
            feature_start.take(where, out=at_bin, mode="clip")
            at_bin += rows
            right = all_bins.take(at_bin, mode="clip") > last_left.take(where, mode="clip")
            where = next_node.take(where, mode="clip")
            where += right
            first, k_nodes = first + k_nodes, 2 * len(split)
            if k_nodes and len(levels) < max_depth:
                parents = room[5, :len(split) * width].reshape(-1, width)
                hist.take(order[split], axis=0, out=parents, mode="clip")
                of_left = parents[np.arange(len(split)), best[split]]
                of_right = parents[:, -1] - of_left
                counted = np.arange(0, k_nodes, 2) + (of_right < of_left)
                totals = np.minimum(of_left, of_right)
        levels.append((np.full(k_nodes, LEAF), np.zeros(k_nodes), np.full(k_nodes, -1), np.full(k_nodes, -1), np.zeros(k_nodes)))
        feature, threshold, left, right, gain = map(np.concatenate, zip(*levels))
        g_leaf = np.bincount(where, weights=grad, minlength=len(feature))
        h_leaf = np.bincount(where, weights=chosen, minlength=len(feature))
        values = -learning_rate * g_leaf / (h_leaf + L2)
        pred += values[where]
        trees.append((np.full(len(feature), t), np.arange(len(feature)), feature, threshold, left, right,
                      np.where(feature == LEAF, values, 0.0), gain))
    return base, list(zip(*(np.concatenate(column).tolist() for column in zip(*trees))))


def _leaf_tables(feat, thr, left, right, value, first):
    """Per split feature its sorted thresholds and a table of the leaves that a row can still reach,
    by the number of thresholds below the row's value; and every tree's leaf values by leaf place.

    A tree's leaves have places from left to right, one bit each, as in a complete tree of the
    ensemble's depth. A split that sends a row to the right clears the places on its left.
    Returns None if the trees are too deep for 64 places.
    """
    tree, depth, code = (np.zeros(len(feat), np.int64) for _ in range(3))
    tree[first] = np.arange(len(first))
    level, deepest = first, 0
    while len(level := level[feat[level] >= 0]):
        deepest += 1
        for child, side in ((left[level], 0), (right[level], 1)):
            tree[child], depth[child], code[child] = tree[level], deepest, 2 * code[level] + side
        level = np.concatenate([left[level], right[level]])
    if deepest > 6:
        return None
    place = code << (deepest - depth)
    leaves = np.flatnonzero(feat < 0)
    values = np.zeros((len(first), 1 << deepest))
    values[tree[leaves], place[leaves]] = value[leaves]
    kind = np.uint32 if deepest <= 5 else np.uint64
    tables = {}
    for f in np.unique(feat[feat >= 0]):
        at = np.flatnonzero(feat == f)
        cuts, cut = np.unique(thr[at], return_inverse=True)
        lefts = (np.uint64(1) << (np.uint64(1) << (deepest - depth[at] - 1).astype(np.uint64))) - np.uint64(1)
        open_leaves = np.full((len(cuts) + 1, len(first)), np.iinfo(kind).max, kind)
        np.bitwise_and.at(open_leaves, (cut + 1, tree[at]), (~(lefts << place[at].astype(np.uint64))).astype(kind))
        tables[int(f)] = cuts, np.bitwise_and.accumulate(open_leaves, axis=0)
    return tables, values


def predict(base: float, node_table, x: np.ndarray, block: int = 1024) -> np.ndarray:
    """Sum of leaf values of a stored ensemble.

    ``node_table`` is a pandas frame with columns tree, node, feature_index,
    threshold, left, right, value. All trees are scored together: a row looks up, once
    for each feature, the leaves that its value leaves open in every tree, and ends
    in the leftmost leaf that all features leave open. Rows are taken ``block`` at a time. Trees deeper
    than 6 levels are walked instead, one level at a time.
    """
    t = node_table.sort_values(["tree", "node"])
    tree = t["tree"].to_numpy()
    first = np.flatnonzero(np.r_[True, tree[1:] != tree[:-1]])
    offset = np.repeat(first, np.diff(np.r_[first, len(tree)]))
    feat = t["feature_index"].to_numpy()
    thr = t["threshold"].to_numpy()
    left = np.where(feat >= 0, t["left"].to_numpy() + offset, -1)
    right = np.where(feat >= 0, t["right"].to_numpy() + offset, -1)
    value = t["value"].to_numpy()
    found = _leaf_tables(feat, thr, left, right, value, first)
    total = np.empty(len(x))
    for start in range(0, len(x), block):
        part = x[start:start + block]
        if found is None:
            total[start:start + block] = _walk(part, feat, thr, left, right, value, first)
            continue
        tables, values = found
        reached = np.full((len(part), len(first)), np.iinfo(np.uint64).max, np.uint64) if values.shape[1] > 32 else np.full(
            (len(part), len(first)), np.iinfo(np.uint32).max, np.uint32)
        for f, (cuts, open_leaves) in tables.items():
            reached &= open_leaves[np.searchsorted(cuts, part[:, f], side="left")]
        lowest = np.bitwise_count((reached & (~reached + reached.dtype.type(1))) - reached.dtype.type(1))
        total[start:start + block] = values[np.arange(len(first)), lowest].sum(axis=1)
    return float(base) + total


def _walk(x, feat, thr, left, right, value, first) -> np.ndarray:
    at = np.tile(first, (len(x), 1))
    rows = np.arange(len(x))[:, None]
    while True:
        f = feat[at]
        inner = f >= 0
        if not inner.any():
            break
        go_left = x[rows, np.maximum(f, 0)] <= thr[at]
        at = np.where(inner, np.where(go_left, left[at], right[at]), at)
    return value[at].sum(axis=1)
