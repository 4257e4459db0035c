"""Trend-plus-seasonality model of one series, in numpy.

``y(t) = g(t) + s(t)`` (additive) or ``y(t) = g(t) * (1 + s(t))``
(multiplicative). The trend ``g`` is flat, piecewise linear with changepoints,
or logistic, ``cap / (1 + exp(-u(t)))`` with ``u`` piecewise linear. The
seasonality ``s`` sums Fourier series with periods of 365.25, 7 and 1 days.

Time is scaled to ``[0, 1]`` over the training history and values by their
largest magnitude. Coefficients minimise the squared error plus a ridge
penalty on changepoint and seasonal coefficients, by damped Gauss-Newton
(one exact step when the model is linear in its coefficients). Intervals come
from the residual variance and the coefficient covariance.

Everything here works on arrays for one series; Spark runs it per series in
grouped pandas functions.
"""

from __future__ import annotations

import base64
import math
from dataclasses import asdict, dataclass, replace
from functools import lru_cache
from statistics import NormalDist

import numpy as np

# Period in days and the Fourier order that ``true`` stands for, per component.
SEASONALITIES = {
    "yearly": (365.25, 10),
    "weekly": (7.0, 3),
    "daily": (1.0, 4),
}
GROWTHS = ("linear", "logistic", "flat")
MODES = ("additive", "multiplicative")


@dataclass(frozen=True)
class Settings:
    """Model settings; seasonality values are ``false``, ``true`` or an order as digits."""

    growth: str = "linear"
    seasonality_mode: str = "additive"
    yearly_seasonality: str = "true"
    weekly_seasonality: str = "true"
    daily_seasonality: str = "false"
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_penalty: float = 10.0
    seasonality_penalty: float = 1e-3
    interval_width: float = 0.95

    def order(self, name: str) -> int:
        return seasonality_order(getattr(self, f"{name}_seasonality"), SEASONALITIES[name][1])

    def validate(self) -> None:
        if self.growth not in GROWTHS:
            raise ValueError(f"growth must be one of {GROWTHS}, got {self.growth!r}")
        if self.seasonality_mode not in MODES:
            raise ValueError(f"seasonality_mode must be one of {MODES}, got {self.seasonality_mode!r}")
        for name in SEASONALITIES:
            self.order(name)


def seasonality_order(setting, default: int) -> int:
    """``false`` is 0, ``true`` the default order, digits an order.

    Booleans are tested before integers, since ``True == 1`` in Python.
    """
    if isinstance(setting, bool):
        return default if setting else 0
    text = str(setting).strip().lower()
    if text == "false":
        return 0
    if text == "true":
        return default
    if text.isdigit():
        return int(text)
    raise ValueError(f"seasonality must be false, true or an order, got {setting!r}")


def fourier(t_days: np.ndarray, period: float, order: int) -> np.ndarray:
    """``[sin(2 pi k t / P), cos(2 pi k t / P)]`` for ``k = 1..order``."""
    if order <= 0:
        return np.zeros((len(t_days), 0))
    k = np.arange(1, order + 1)
    arg = 2.0 * np.pi * np.outer(t_days, k) / period
    return np.column_stack([np.sin(arg), np.cos(arg)])


class _Design:
    """Columns of the model at given days, from the fitted scaling."""

    def __init__(self, settings: Settings, t_scale: float, changepoints: np.ndarray):
        self.s = settings
        self.t_scale = t_scale
        self.cp = changepoints

    def trend_columns(self, t_days: np.ndarray) -> np.ndarray:
        t = t_days / self.t_scale
        if self.s.growth == "flat":
            return np.ones((len(t), 1))
        hinge = np.maximum(t[:, None] - self.cp[None, :], 0.0) if len(self.cp) else np.zeros((len(t), 0))
        return np.column_stack([np.ones(len(t)), t, hinge])

    def seasonal_columns(self, t_days: np.ndarray) -> np.ndarray:
        parts = [fourier(t_days, SEASONALITIES[n][0], self.s.order(n)) for n in SEASONALITIES]
        return np.column_stack(parts) if parts else np.zeros((len(t_days), 0))

    def penalty(self) -> np.ndarray:
        """Ridge weight per coefficient: trend hinges, then seasonal terms."""
        n_trend = 1 if self.s.growth == "flat" else 2 + len(self.cp)
        w = np.zeros(n_trend)
        if self.s.growth != "flat":
            w[2:] = self.s.changepoint_penalty
        n_seas = sum(2 * self.s.order(n) for n in SEASONALITIES)
        return np.concatenate([w, np.full(n_seas, self.s.seasonality_penalty)])

    def columns(self, t_days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.trend_columns(t_days), self.seasonal_columns(t_days)

    def evaluate(self, theta: np.ndarray, t_days: np.ndarray, cap_s: float | None, cols=None):
        """Scaled prediction and its Jacobian with respect to ``theta``.

        ``cols`` are the design columns at ``t_days`` when already built; the
        fit builds them once and reuses them in every iteration.
        """
        xg, xs = cols if cols is not None else self.columns(t_days)
        bg, bs = theta[: xg.shape[1]], theta[xg.shape[1]:]
        u, jac = xg @ bg, np.empty((len(xg), len(theta)))
        of_trend, of_seasons = jac[:, : xg.shape[1]], jac[:, xg.shape[1]:]  # filled in place, without copies
        if self.s.growth == "logistic":
            sig = 1.0 / (1.0 + np.exp(-np.clip(u, -60, 60)))
            g = cap_s * sig
            slope = cap_s * sig * (1.0 - sig)
        else:
            g, slope = u, np.ones(len(u))
        np.multiply(slope[:, None], xg, out=of_trend)
        s = xs @ bs
        if self.s.seasonality_mode == "additive":
            of_seasons[:] = xs
            return g + s, jac
        of_trend *= (1.0 + s)[:, None]
        np.multiply(xs, g[:, None], out=of_seasons)
        return g * (1.0 + s), jac


@lru_cache(maxsize=64)
def _half(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of one half of a symmetric matrix."""
    return np.triu_indices(size)


def _packed(cov: np.ndarray) -> str:
    """One half of a symmetric matrix with all its digits, in a quarter of the space of its numbers as text.

    The covariance is nearly all of a saved model.
    """
    return base64.b64encode(cov[_half(len(cov))].astype("<f8").tobytes()).decode()


def _unpacked(cov: str | list, size: int) -> np.ndarray:
    """The whole matrix; models saved with a list of its rows are read too."""
    if isinstance(cov, list):
        return np.asarray(cov, dtype=float)
    half = np.zeros((size, size))
    half[_half(size)] = np.frombuffer(base64.b64decode(cov), dtype="<f8")
    return half + np.triu(half, 1).T


def _changepoints(t: np.ndarray, n: int, span: float) -> np.ndarray:
    """Up to ``n`` changepoints at evenly spaced rows of the first ``span`` of history."""
    hist = int(math.floor(len(t) * span))
    n = min(n, hist - 1)
    if n <= 0:
        return np.zeros(0)
    idx = np.linspace(0, hist - 1, n + 1).round().astype(int)[1:]
    return np.unique(t[idx])


def _minimise(residuals, theta: np.ndarray, penalty, max_iter: int, linear: bool = False) -> np.ndarray:
    """Coefficients of least squared residuals plus penalty, by damped Gauss-Newton steps.

    ``residuals`` gives the residuals and the Jacobian of the prediction;
    ``penalty`` the ridge weights and what the penalty has beside them.
    """

    def objective(th):
        r, jac = residuals(th)
        lam, more = penalty(th)
        return float(r @ r + (lam * th) @ th) + more, r, jac, lam

    obj, r, jac, lam = objective(theta)
    products, moments = jac.T @ jac + np.diag(lam), jac.T @ r - lam * theta
    mu = 0.0 if linear else 1e-3
    for _ in range(max_iter):
        a = products + mu * np.eye(len(theta))
        try:
            step = np.linalg.solve(a, moments)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(a, moments, rcond=None)[0]
        cand = theta + step
        c_obj, r, jac, lam = objective(cand)
        if c_obj <= obj:
            converged = obj - c_obj <= 1e-10 * max(obj, 1e-12)
            theta, obj = cand, c_obj
            if converged or linear:
                break
            products, moments = jac.T @ jac + np.diag(lam), jac.T @ r - lam * theta
            mu = mu / 3.0
        else:
            mu = max(mu * 10.0, 1e-6)
            if mu > 1e8:
                break
    return theta


def _fit_with_level(design: _Design, t_days, ys, cols, constant: np.ndarray, theta: np.ndarray, lam: np.ndarray, max_iter: int) -> np.ndarray:
    """Coefficients where some multiplying seasonal terms are constant, such as daily ones of one value a day.

    Together these terms are a level by which the trend is multiplied, so the
    same prediction has many splits into trend and level, and only the penalty
    tells them apart. Solved for the product and for the other seasons relative
    to the level, the best level follows from the penalty, and few steps are enough.
    """
    xg, xs = cols
    n_trend, values = xg.shape[1], xs[0, constant]
    free = np.concatenate([np.ones(n_trend, dtype=bool), ~constant])
    ridge, squares = lam[free], float(values @ values)
    of_level = lam[-1] / squares
    varying = xg, xs[:, ~constant]

    def level(th):
        """The level of least penalty: the positive root of ``a l^4 - b l^3 - c``."""
        weights = ridge * th * th
        c, a = float(weights[:n_trend].sum()), float(weights[n_trend:].sum()) + of_level
        at = 1.0 + (c / a) ** 0.25  # above the root, from where Newton's steps only fall
        for _ in range(50):
            step = (a * at**4 - of_level * at**3 - c) / (4 * a * at**3 - 3 * of_level * at**2)
            at -= step
            if step <= 1e-13 * at:
                break
        return at

    def penalty(th):
        at = level(th)
        return np.concatenate([ridge[:n_trend] / at**2, ridge[n_trend:] * at**2]), of_level * (at - 1.0) ** 2

    def residuals(th):
        pred, jac = design.evaluate(th, t_days, None, varying)
        return ys - pred, jac

    found = _minimise(residuals, theta[free], penalty, max_iter)
    at, out = level(found), np.zeros(len(lam))
    out[free] = np.concatenate([found[:n_trend] / at, found[n_trend:] * at])
    out[n_trend:][constant] = (at - 1.0) * values / squares
    return out


def fit(t_days: np.ndarray, y: np.ndarray, settings: Settings, cap: float | None = None,
        max_iter: int = 50) -> dict:
    """Fit one series; ``t_days`` are days since the series' first date.

    Returns the model state (JSON-ready). Raises ``ValueError`` for settings
    the data cannot support, such as logistic growth without a cap.
    """
    settings.validate()
    if settings.growth == "logistic" and (cap is None or not np.isfinite(cap)):
        raise ValueError("logistic growth needs a cap")
    t_scale = float(max(t_days.max(), 1.0))
    y_scale = float(max(np.abs(y).max(), 1e-12))
    ys = y / y_scale
    cap_s = None if cap is None else float(cap) / y_scale
    if cap_s is not None and settings.growth == "logistic" and cap_s <= 0:
        raise ValueError("cap must be positive")
    design = _Design(settings, t_scale, _changepoints(t_days / t_scale, settings.n_changepoints, settings.changepoint_range))
    lam = design.penalty()
    cols = xg, xs = design.columns(t_days)
    n_trend = xg.shape[1]
    theta = np.zeros(len(lam))
    if settings.growth == "logistic":
        frac = np.clip(ys / cap_s, 0.01, 0.99)
        theta[:n_trend] = np.linalg.lstsq(xg, np.log(frac / (1 - frac)), rcond=None)[0]
    elif settings.seasonality_mode == "multiplicative":
        theta[:n_trend] = np.linalg.lstsq(xg, ys, rcond=None)[0]

    def residuals(th):
        pred, jac = design.evaluate(th, t_days, cap_s, cols)
        return ys - pred, jac

    constant = np.ptp(xs, axis=0) < 1e-6
    a_level = settings.seasonality_penalty > 0 and np.abs(xs[0, constant]).sum() > 0.5
    if a_level and settings.growth != "logistic" and settings.seasonality_mode == "multiplicative":
        theta = _fit_with_level(design, t_days, ys, cols, constant, theta, lam, max_iter)
    else:
        theta = _minimise(residuals, theta, lambda _: (lam, 0.0), max_iter, is_linear(settings))
    r, jac = residuals(theta)
    n, p = len(ys), len(theta)
    dof = max(n - p, 1)
    sigma = math.sqrt(float(r @ r) / dof)
    cov = np.linalg.pinv(jac.T @ jac + np.diag(lam), hermitian=True)
    return {
        "settings": asdict(settings),
        "t_scale": t_scale,
        "y_scale": y_scale,
        "cap": cap,
        "changepoints": design.cp.tolist(),
        "theta": theta.tolist(),
        "cov": _packed(cov),
        "sigma": sigma,
        "n": n,
    }


def is_linear(settings: Settings) -> bool:
    """Whether the prediction is a weighted sum of columns: no saturation, and seasons that add."""
    return settings.growth != "logistic" and settings.seasonality_mode == "additive"


class NormalEquations:
    """Sums over days from which every model that is linear in its coefficients is solved.

    The sums cover all columns that models up to the orders of ``widest`` can
    have, on one grid of changepoints. A model is a choice of these columns,
    so solving it never reads the days again, and days can be added between
    two solutions.
    """

    def __init__(self, widest: Settings, t_scale: float, y_scale: float, changepoints: np.ndarray):
        self.widest, self.y_scale = replace(widest, growth="linear", seasonality_mode="additive"), y_scale
        self.design = _Design(self.widest, t_scale, changepoints)
        size = len(self.design.penalty())
        self.products, self.moments = np.zeros((size, size)), np.zeros(size)
        self.squares, self.n = 0.0, 0

    @classmethod
    def of(cls, t_days: np.ndarray, y: np.ndarray, widest: Settings) -> NormalEquations:
        """The sums over a whole history, scaled and with changepoints as :func:`fit` would choose them."""
        t_scale, y_scale = float(max(t_days.max(), 1.0)), float(max(np.abs(y).max(), 1e-12))
        sums = cls(widest, t_scale, y_scale, _changepoints(t_days / t_scale, widest.n_changepoints, widest.changepoint_range))
        sums.add(t_days, y)
        return sums

    def columns(self, t_days: np.ndarray) -> np.ndarray:
        return np.column_stack(self.design.columns(t_days))

    def add(self, t_days: np.ndarray, y: np.ndarray) -> None:
        x, ys = self.columns(t_days), y / self.y_scale
        self.products += x.T @ x
        self.moments += x.T @ ys
        self.squares += float(ys @ ys)
        self.n += len(ys)

    def chosen(self, settings: Settings, last_changepoint: float = math.inf) -> np.ndarray:
        """Positions of a model's columns: its trend up to a changepoint (scaled time), and its seasonal terms."""
        at = [0] if settings.growth == "flat" else [0, 1, *(2 + np.flatnonzero(self.design.cp <= last_changepoint))]
        start = 2 + len(self.design.cp)
        for name in SEASONALITIES:
            order, widest = settings.order(name), self.widest.order(name)
            at += [*range(start, start + order), *range(start + widest, start + widest + order)]
            start += 2 * widest
        return np.array(at)

    def needed(self) -> np.ndarray:
        """Which columns can have a coefficient: those of the trend, and seasonal terms that change over the days.

        A term that doesn't change only repeats the trend's level, and its penalty keeps it at zero.
        """
        needed = self.n * self.products.diagonal() - self.products[0] ** 2 > 1e-9 * self.n**2
        needed[: 2 + len(self.design.cp)] = True
        return needed

    def solve(self, at: np.ndarray) -> np.ndarray:
        """The coefficients of a model with the columns ``at``."""
        matrix = self.products[np.ix_(at, at)] + np.diag(self.design.penalty()[at])
        try:
            return np.linalg.solve(matrix, self.moments[at])
        except np.linalg.LinAlgError:
            return np.linalg.lstsq(matrix, self.moments[at], rcond=None)[0]

    def state(self, settings: Settings, last_changepoint: float = math.inf) -> dict:
        """The fitted model, as :func:`fit` returns it."""
        at = self.chosen(settings, last_changepoint)
        theta, products = self.solve(at), self.products[np.ix_(at, at)]
        error = max(self.squares - 2 * float(self.moments[at] @ theta) + float(theta @ products @ theta), 0.0)
        return {
            "settings": asdict(settings),
            "t_scale": self.design.t_scale,
            "y_scale": self.y_scale,
            "cap": None,
            "changepoints": self.design.cp[self.design.cp <= last_changepoint].tolist(),
            "theta": theta.tolist(),
            "cov": _packed(np.linalg.pinv(products + np.diag(self.design.penalty()[at]), hermitian=True)),
            "sigma": math.sqrt(error / max(self.n - len(at), 1)),
            "n": self.n,
        }


def predict(state: dict, t_days: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Point forecast and interval bounds at ``t_days`` (days since the first date)."""
    settings = Settings(**state["settings"])
    design = _Design(settings, state["t_scale"], np.asarray(state["changepoints"], dtype=float))
    theta = np.asarray(state["theta"], dtype=float)
    cov = _unpacked(state["cov"], len(theta))
    y_scale = state["y_scale"]
    cap_s = None if state["cap"] is None else state["cap"] / y_scale
    pred, jac = design.evaluate(theta, np.asarray(t_days, dtype=float), cap_s)
    lever = np.einsum("ij,ij->i", jac @ cov, jac)
    z = NormalDist().inv_cdf(0.5 + settings.interval_width / 2.0)
    half = z * state["sigma"] * np.sqrt(1.0 + np.maximum(lever, 0.0))
    return pred * y_scale, (pred - half) * y_scale, (pred + half) * y_scale


def components(state: dict, t_days: np.ndarray) -> dict[str, np.ndarray]:
    """The parts of the prediction at ``t_days``: ``trend``, and one for each kind of seasonality.

    The prediction is their sum, or for seasons that multiply, the trend times
    one plus the sum of the seasons.
    """
    settings = Settings(**state["settings"])
    design = _Design(settings, state["t_scale"], np.asarray(state["changepoints"], dtype=float))
    theta, t = np.asarray(state["theta"], dtype=float), np.asarray(t_days, dtype=float)
    columns = design.trend_columns(t)
    start, trend = columns.shape[1], columns @ theta[: columns.shape[1]]
    if settings.growth == "logistic":
        trend = state["cap"] / (1.0 + np.exp(-np.clip(trend, -60, 60)))
    else:
        trend = trend * state["y_scale"]
    parts = {"trend": trend}
    for name, (period, _) in SEASONALITIES.items():
        columns = fourier(t, period, settings.order(name))
        parts[name] = columns @ theta[start : start + columns.shape[1]] * (state["y_scale"] if settings.seasonality_mode == "additive" else 1.0)
        start += columns.shape[1]
    return parts
