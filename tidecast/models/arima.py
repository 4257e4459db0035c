"""Seasonal ARIMA of one regular series, in numpy, with automatic orders.

The model is ``phi(B) (1-B)^d (1-B^m)^D y_t = c + theta(B) e_t``. Seasonal
AR and MA terms enter as extra lags ``m, 2m, ...`` of one subset ARMA
(coefficients free, not constrained to a product of polynomials).

* ``d <= 2`` is chosen by repeated KPSS tests and ``D <= 1`` by seasonal
  strength, as in automatic ARIMA.
* Coefficients come from Hannan-Rissanen: a long autoregression estimates
  the innovations, then one least-squares solve on lagged values and lagged
  innovations gives the ARMA coefficients, refined by one more pass with
  innovations recomputed from the fitted model.
* Orders ``p, q <= 3`` and ``P, Q <= 1`` are searched over the whole grid by
  AICc on a common sample; non-stationary and non-invertible fits are
  rejected. A constant is allowed only when ``d + D <= 1``.
* Forecasts run the recursion on the undifferenced series; intervals are
  ``yhat +/- z sigma sqrt(sum psi^2)``.
"""

from __future__ import annotations

import itertools
import math
from statistics import NormalDist

import numpy as np

KPSS_CRITICAL_5PCT = 0.463
SEASONAL_STRENGTH_THRESHOLD = 0.64
MIN_EIGENVALUE = 1e-8
BLOCK = 64


def difference(y: np.ndarray, d: int, D: int = 0, m: int = 1) -> np.ndarray:
    w = np.asarray(y, dtype=float)
    for _ in range(D):
        w = w[m:] - w[:-m]
    for _ in range(d):
        w = np.diff(w)
    return w


def kpss_stat(x: np.ndarray) -> float:
    """KPSS level-stationarity statistic with a Bartlett long-run variance."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(3 * math.sqrt(n) / 13)
    lrv = float(e @ e)
    for lag in range(1, lags + 1):
        lrv += 2.0 * (1.0 - lag / (lags + 1.0)) * float(e[lag:] @ e[:-lag])
    lrv /= n
    if lrv <= 0:
        return 0.0
    return float(s @ s) / (n * n * lrv)


def choose_d(y: np.ndarray, max_d: int = 2) -> int:
    d = 0
    w = np.asarray(y, dtype=float)
    while d < max_d and len(w) > 10 and np.std(w) > 0 and kpss_stat(w) > KPSS_CRITICAL_5PCT:
        w = np.diff(w)
        d += 1
    return d


def seasonal_strength(y: np.ndarray, m: int) -> float:
    """``1 - var(remainder) / var(seasonal + remainder)`` of a moving-average decomposition."""
    n = len(y)
    if m <= 1 or n < 3 * m:
        return 0.0
    kernel = np.ones(m) / m
    if m % 2 == 0:
        kernel = np.convolve(kernel, [0.5, 0.5])
    trend = np.convolve(y, kernel, mode="valid")
    off = (len(kernel) - 1) // 2
    detr = y[off: off + len(trend)] - trend
    phase = (np.arange(len(detr)) + off) % m
    means = np.array([detr[phase == k].mean() for k in range(m)])
    seas = means[phase] - means.mean()
    rem = detr - seas
    denom = np.var(seas + rem)
    if denom <= 0:
        return 0.0
    return max(0.0, 1.0 - np.var(rem) / denom)


def choose_seasonal_d(y: np.ndarray, m: int) -> int:
    return int(m > 1 and seasonal_strength(np.asarray(y, dtype=float), m) > SEASONAL_STRENGTH_THRESHOLD)


def _lags(order: int, seasonal: int, m: int) -> list[int]:
    return list(range(1, order + 1)) + [m * k for k in range(1, seasonal + 1) if m > 1]


def _is_stable(coefs: dict[int, float]) -> bool:
    """Roots of ``1 - sum a_i z^i`` lie outside the unit circle."""
    if not coefs:
        return True
    top = max(coefs)
    if sum(map(abs, coefs.values())) * (1.0 + 1e-6) ** top < 1.0:
        return True  # the sum can't reach 1 that close to the circle
    poly = np.zeros(top + 1)
    poly[0] = 1.0
    for lag, a in coefs.items():
        poly[lag] = -a
    roots = np.roots(poly[::-1])
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def _solve(gram: np.ndarray, moments: np.ndarray) -> np.ndarray | None:
    """Least-squares coefficients from normal equations; None where these are too close to singular to be trusted."""
    scale = np.sqrt(gram.diagonal())
    if not len(scale) or not (np.isfinite(scale).all() and scale.all()):
        return None
    scaled = gram / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled)[0] < MIN_EIGENVALUE:
        return None
    return np.linalg.solve(scaled, moments / scale) / scale


def _least_squares(x: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Coefficients of the columns of ``x``, by a full decomposition only where normal equations would lose digits."""
    beta = _solve(x.T @ x, x.T @ target)
    return np.linalg.lstsq(x, target, rcond=None)[0] if beta is None else beta


def _long_ar_residuals(w: np.ndarray, k: int) -> np.ndarray:
    n = len(w)
    x = np.column_stack([np.ones(n - k)] + [w[k - i: n - i] for i in range(1, k + 1)])
    beta = _least_squares(x, w[k:])
    e = np.zeros(n)
    e[k:] = w[k:] - x @ beta
    return e


def _arma_regression(w, e, ar_lags, ma_lags, const, start):
    n = len(w)
    cols = [np.ones(n - start)] if const else []
    cols += [w[start - lag: n - lag] for lag in ar_lags]
    cols += [e[start - lag: n - lag] for lag in ma_lags]
    target = w[start:]
    if not cols:
        return np.zeros(0), target
    x = np.column_stack(cols)
    beta = _least_squares(x, target)
    return beta, target - x @ beta


def _split(beta, ar_lags, ma_lags, const):
    i = 1 if const else 0
    c = float(beta[0]) if const else 0.0
    ar = {lag: float(b) for lag, b in zip(ar_lags, beta[i: i + len(ar_lags)])}
    ma = {lag: float(b) for lag, b in zip(ma_lags, beta[i + len(ar_lags):])}
    return c, ar, ma


def _innovations(w: np.ndarray, c: float, ar: dict, ma: dict) -> np.ndarray:
    """Innovations of an ARMA on ``w`` by the recursion, zero before the start."""
    n = len(w)
    p = max(ar) if ar else 0
    base = np.full(n, c)
    for lag, a in ar.items():
        base[lag:] += a * w[:-lag]
    e = w - base
    e[:p] = 0.0
    if not ma:
        return e
    e[p:] = _without_ma(e[p:], ma)
    return e


def _without_ma(x: np.ndarray, ma: dict) -> np.ndarray:
    """``e`` of ``x_t = e_t + sum b_i e_(t-i)``, zero before the start.

    A block of values depends on those before it through the last ``max(ma)``
    of them alone, so the recursion runs over blocks instead of single values.
    """
    past, size = max(ma), max(BLOCK, max(ma))
    terms, response = list(ma.items()), [0.0] * (past - 1) + [1.0]  # of e to a single 1 in x
    for _ in range(size - 1):
        value = 0.0
        for lag, b in terms:
            value -= b * response[-lag]
        response.append(value)
    steps = np.arange(size)
    within = np.array([0.0] * (size - past) + response)[size - 1 + steps[:, None] - steps]
    carried = np.zeros((size, past))
    for lag, b in ma.items():
        carried[steps[:lag], past - lag + steps[:lag]] = -b
    carried = within @ carried
    blocks = np.concatenate([x, np.zeros(-len(x) % size)]).reshape(-1, size) @ within.T
    for before, block in zip(blocks, blocks[1:]):
        block += carried @ before[-past:]
    return blocks.ravel()[: len(x)]


def _aicc(sse: float, n: int, k: int) -> float:
    if n - k - 1 <= 0 or sse <= 0:
        return math.inf
    return n * math.log(sse / n) + 2 * k + 2 * k * (k + 1) / (n - k - 1)


def search_orders(y: np.ndarray, m: int, max_p: int = 3, max_q: int = 3, max_P: int = 1, max_Q: int = 1,
                  d: int | None = None, D: int | None = None) -> dict:
    """Orders ``p, d, q, P, D, Q`` and constant chosen by AICc."""
    y = np.asarray(y, dtype=float)
    if D is None:
        D = choose_seasonal_d(y, m)
    if d is None:
        d = choose_d(difference(y, 0, D, m))
    w = difference(y, d, D, m)
    n = len(w)
    max_P = max_P if m > 1 else 0
    max_Q = max_Q if m > 1 else 0
    k_long = min(max(10, max_q + max_Q * m + 3), max(n // 4, 1))
    max_lag = max(max_p + max_P * m, max_q + max_Q * m)
    start = k_long + max_lag
    if n - start < 10:
        return {"p": 0, "d": d, "q": 0, "P": 0, "D": D, "Q": 0, "m": m, "const": d + D <= 1 and n > 0, "search": "too_short"}
    e = _long_ar_residuals(w, k_long)
    consts = [False, True] if d + D <= 1 else [False]
    all_ar, all_ma = _lags(max_p, max_P, m), _lags(max_q, max_Q, m)
    target = w[start:]
    x = np.column_stack([np.ones(n - start), *[w[start - lag: n - lag] for lag in all_ar], *[e[start - lag: n - lag] for lag in all_ma]])
    gram, moments, squares = x.T @ x, x.T @ target, float(target @ target)
    sound = _solve(gram, moments) is not None  # then so is every choice of columns
    ranked = []
    for p, q, P, Q, const in itertools.product(range(max_p + 1), range(max_q + 1), range(max_P + 1),
                                                range(max_Q + 1), consts):
        ar_lags, ma_lags = _lags(p, P, m), _lags(q, Q, m)
        at = [0] * const + [1 + all_ar.index(lag) for lag in ar_lags] + [1 + len(all_ar) + all_ma.index(lag) for lag in ma_lags]
        beta = np.linalg.solve(gram[np.ix_(at, at)], moments[at]) if sound else None
        sse = squares - float(beta @ moments[at]) if sound else 0.0
        if sse <= 1e-6 * squares:  # too small a difference of large sums
            beta, resid = _arma_regression(w, e, ar_lags, ma_lags, const, start)
            sse = float(resid @ resid)
        score = _aicc(sse, n - start, len(beta) + 1)
        if score < math.inf:
            orders = {"p": p, "d": d, "q": q, "P": P, "D": D, "Q": Q, "m": m, "const": const}
            ranked.append((score, orders, _split(beta, ar_lags, ma_lags, const)))
    for _, orders, (_, ar, ma) in sorted(ranked, key=lambda candidate: candidate[0]):
        if _is_stable(ar) and _is_stable({k: -v for k, v in ma.items()}):
            return orders
    return {"p": 0, "d": d, "q": 0, "P": 0, "D": D, "Q": 0, "m": m, "const": d + D <= 1}


def _expand(ar: dict, d: int, D: int, m: int) -> np.ndarray:
    """``pi`` of ``phi(B)(1-B)^d(1-B^m)^D = 1 - sum pi_i B^i``, index 0 unused."""
    poly = np.zeros((max(ar) if ar else 0) + 1)
    poly[0] = 1.0
    for lag, a in ar.items():
        poly[lag] -= a
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    for _ in range(D):
        seas = np.zeros(m + 1)
        seas[0], seas[m] = 1.0, -1.0
        poly = np.convolve(poly, seas)
    return -poly


def fit(y: np.ndarray, orders: dict) -> dict:
    """Coefficients for given orders on a regular series; returns the model state.

    Coefficients with roots on or inside the unit circle make forecasts
    explode. Such a fit is repeated without its moving-average terms, then
    without its autoregressive ones; the state's ``orders`` name what was
    fitted and, as ``unstable``, the orders given up.
    """
    y = np.asarray(y, dtype=float)
    d, D, m = orders["d"], orders["D"], orders["m"]
    w = difference(y, d, D, m)
    ar_lags = _lags(orders["p"], orders["P"], m)
    ma_lags = _lags(orders["q"], orders["Q"], m)
    const = bool(orders["const"])
    max_lag = max(ar_lags + ma_lags + [0])
    if len(w) < max_lag + 3:
        raise ValueError("series too short for the orders")
    if ma_lags:
        k_long = min(max(10, max_lag + 3), max(len(w) // 4, 1))
        e = _long_ar_residuals(w, k_long)
        beta, _ = _arma_regression(w, e, ar_lags, ma_lags, const, k_long + max_lag)
        c, ar, ma = _split(beta, ar_lags, ma_lags, const)
        with np.errstate(over="ignore", invalid="ignore"):  # innovations of an unstable first pass can grow without end
            e = _innovations(w, c, ar, ma)
        start = max(ar_lags + [0]) + max_lag
        if len(w) - start > len(beta) + 2 and np.abs(e).max() < 1e100:
            beta2, _ = _arma_regression(w, e, ar_lags, ma_lags, const, start)
            c2, ar2, ma2 = _split(beta2, ar_lags, ma_lags, const)
            if _is_stable(ar2) and _is_stable({k: -v for k, v in ma2.items()}):
                c, ar, ma = c2, ar2, ma2
    else:
        beta, _ = _arma_regression(w, np.zeros(len(w)), ar_lags, [], const, max_lag)
        c, ar, ma = _split(beta, ar_lags, [], const)
    if not (_is_stable(ar) and _is_stable({k: -v for k, v in ma.items()})):
        dropped = ("q", "Q") if ma_lags else ("p", "P")
        given_up = orders.get("unstable") or [orders[name] for name in "pqPQ"]
        return fit(y, {**orders, **dict.fromkeys(dropped, 0), "unstable": given_up})
    pi = _expand(ar, d, D, m)
    e_y = _innovations(y, c, {i: float(pi[i]) for i in range(1, len(pi)) if pi[i] != 0.0}, ma)
    warm = d + D * m
    used = e_y[max(warm + max(ar_lags + [0]), len(pi) - 1):]
    sigma2 = float(used @ used / max(len(used) - len(ar) - len(ma) - int(const), 1)) if len(used) else 0.0
    tail = max(len(pi) - 1, max(ma) if ma else 0, 1)
    return {
        "orders": orders,
        "c": c,
        "ar": {str(k): v for k, v in ar.items()},
        "ma": {str(k): v for k, v in ma.items()},
        "pi": pi[1:].tolist(),
        "sigma2": sigma2,
        "warmup": warm,
        "tail_y": y[-tail:].tolist(),
        "tail_e": e_y[-tail:].tolist(),
    }


def _coef_maps(state: dict):
    pi = {i + 1: float(a) for i, a in enumerate(state["pi"]) if a != 0.0}
    ma = {int(k): float(v) for k, v in state["ma"].items()}
    return pi, ma


def psi_weights(state: dict, h: int) -> np.ndarray:
    pi, ma = _coef_maps(state)
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        v = ma.get(j, 0.0)
        for i, a in pi.items():
            if i <= j:
                v += a * psi[j - i]
        psi[j] = v
    return psi


def forecast(state: dict, h: int, interval_width: float = 0.95):
    """Point forecasts and interval bounds for steps ``1..h`` after the last grid day."""
    if h <= 0:
        empty = np.zeros(0)
        return empty, empty, empty
    pi, ma = _coef_maps(state)
    ys = list(state["tail_y"])
    es = list(state["tail_e"])
    out = np.zeros(h)
    for step in range(h):
        v = state["c"]
        for i, a in pi.items():
            v += a * ys[-i]
        for j, b in ma.items():
            if j <= len(es):
                v += b * es[-j]
        out[step] = v
        ys.append(v)
        es.append(0.0)
    psi = psi_weights(state, h)
    z = NormalDist().inv_cdf(0.5 + interval_width / 2.0)
    half = z * math.sqrt(max(state["sigma2"], 0.0)) * np.sqrt(np.cumsum(psi * psi))
    return out, out - half, out + half


def fitted(state: dict, y: np.ndarray, interval_width: float = 0.95):
    """In-sample one-step predictions; the first ``warmup`` values are NaN."""
    pi, ma = _coef_maps(state)
    y = np.asarray(y, dtype=float)
    e = _innovations(y, state["c"], pi, ma)
    pred = y - e
    pred[: state["warmup"]] = np.nan
    z = NormalDist().inv_cdf(0.5 + interval_width / 2.0)
    half = z * math.sqrt(max(state["sigma2"], 0.0))
    return pred, pred - half, pred + half
