"""A plain-Python statement of the fit rules, used to check the distributed fit."""

from __future__ import annotations


def distance(c, x, metric="sum_diff"):
    if callable(metric):
        return metric(c, x)
    if metric == "sum_diff":
        total = 0.0
        first = True
        for a, b in zip(c, x):
            total = (a - b) if first else total + (a - b)
            first = False
        return abs(total)
    return sum((a - b) * (a - b) for a, b in zip(c, x))


def nearest(centers, x, ties, metric="sum_diff"):
    best_id, best = None, None
    for cid in sorted(centers):
        d = distance(centers[cid], x, metric)
        if best is None or d < best or (ties == "highest" and d == best):
            best_id, best = cid, d
    return best_id, best


def seeds(points, k):
    out, seen = {}, set()
    for p in points:
        key = tuple(0.0 if v == 0 else v for v in p)
        if key not in seen:
            seen.add(key)
            out[len(out)] = list(key)
            if len(out) == k:
                break
    return out


def fit(points, k, ties, tol=0.1, max_iter=300, metric="sum_diff", init=None):
    centers = dict(init) if init is not None else seeds(points, k)
    history = [dict(centers)]
    rounds, converged = 0, False
    for r in range(1, max_iter + 1):
        sums, counts = {}, {}
        for p in points:
            cid, _ = nearest(centers, p, ties, metric)
            acc = sums.setdefault(cid, [0.0] * len(p))
            for i, v in enumerate(p):
                acc[i] += v
            counts[cid] = counts.get(cid, 0) + 1
        new = {cid: [v / counts[cid] for v in acc] for cid, acc in sums.items()}
        old_total = sum(sum(c) for _, c in sorted(centers.items()))
        new_total = sum(sum(c) for _, c in sorted(new.items()))
        centers = new
        rounds = r
        history.append(dict(centers))
        if abs(old_total - new_total) <= tol:
            converged = True
            break
    return centers, rounds, converged, history
