"""Bounded least-squares fits of the Gompertz growth curve, many runs at once.

    y(t) = y0 + a * exp(-b * exp(-k_g * (t - t_i)))

Runs of a batch are padded to a common length with a mask, and a projected
Levenberg–Marquardt iteration runs on all of them together (`b` is fitted on
a log scale, steps are clipped to the bounds).  Each run is fitted from a few
starting points and keeps the best.  A run leaves the iteration once it has settled,
so its fit costs its own number of turns and does not depend on the runs beside it.
"""

from __future__ import annotations

import numpy as np

B_LO, B_HI = 1e-3, 1e4
K_LO, K_HI = 1e-3, 5.0
Y_FLOOR = 1e-3
MAX_ITER = 200
LEAST_GAIN, PATIENCE = 1e-6, 15  # a run has settled after so many turns without such a share gained


def curve(t, a, b, ti, k, y0):
    return y0 + a * np.exp(-b * np.exp(np.clip(-k * (t - ti), -700.0, 700.0)))


def curve_sums(t, y, m, th):
    """Per run the products of the curve's derivatives with each other and with the residuals,
    and the sum of squared residuals."""
    a, u, ti, k, y0 = (th[:, j:j + 1] for j in range(5))
    late = t - ti
    e = np.exp(np.clip(-k * late, -700.0, 700.0))
    be = np.exp(u) * e
    g = np.exp(-be) * m
    parts = np.empty((len(th), 6, t.shape[1]))
    parts[:, 0] = g
    abge = np.multiply(a * be, g, out=be)
    parts[:, 1], parts[:, 2], parts[:, 3], parts[:, 4] = -abge, -k * abge, late * abge, m
    parts[:, 5] = (y - y0) * m - a * g
    sums = parts @ parts.transpose(0, 2, 1)
    return sums[:, :5, :5], sums[:, :5, 5], sums[:, 5, 5]


def _steps(damp, jtr):
    """The solution of every run's equations; the shortest one where they are singular."""
    singular = np.linalg.det(damp) == 0
    if not singular.any():
        return np.linalg.solve(damp, jtr[..., None])[..., 0]
    out = np.empty_like(jtr)
    out[~singular] = np.linalg.solve(damp[~singular], jtr[~singular, :, None])[..., 0]
    for i in np.flatnonzero(singular):
        out[i] = np.linalg.lstsq(damp[i], jtr[i], rcond=None)[0]
    return out


def to_log_b(p):
    """Parameters with `b` replaced by its logarithm, the scale it is fitted on."""
    return np.concatenate([p[:, :1], np.log(p[:, 1:2]), p[:, 2:]], axis=1)


def fit(t, y, m, start, lo, hi, max_iter: int = MAX_ITER):
    """Fit every run of a padded batch from one start.

    `t`, `y`, `m` are (runs, length) arrays (m is 1 on real points); `start`,
    `lo`, `hi` are (runs, 5) arrays over (a, b, t_i, k_g, y0) with `b` on its
    natural scale.  Returns the parameters and the sums of squared residuals.
    """
    return settle(curve_sums, (t, y, m), start, lo, hi, max_iter)


def settle(sums, points, start, lo, hi, max_iter: int = MAX_ITER):
    """`fit` with the sums over a run's points from `sums(*points, parameters)`.

    `points` are arrays with one entry per run; those of the runs still being fitted are
    passed on, with their parameters (`b` on a log scale).
    """
    lo_t, hi_t = to_log_b(lo), to_log_b(hi)
    th = np.clip(to_log_b(start), lo_t, hi_t)
    out, out_sse = th.copy(), np.full(len(th), np.inf)
    left, lam, stall = np.arange(len(th)), np.full(len(th), 1e-3), np.zeros(len(th), int)
    jtj, jtr, sse = sums(*points, th)
    eye = np.eye(5)
    for _ in range(max_iter):
        # Parameters that lean against a bound stay there, so that the others take whole steps.
        held = ((th <= lo_t) & (jtr <= 0)) | ((th >= hi_t) & (jtr >= 0))
        free = ~held[:, :, None] & ~held[:, None, :]
        damp = np.where(free, jtj + lam[:, None, None] * (jtj * eye + 1e-12 * eye), eye)
        trial = np.clip(th + np.nan_to_num(_steps(damp, np.where(held, 0.0, jtr))), lo_t, hi_t)
        new_jtj, new_jtr, new_sse = sums(*points, trial)
        going = stall < PATIENCE
        better = going & (new_sse < sse)
        with np.errstate(invalid="ignore", divide="ignore"):
            gain = np.where(better, (sse - new_sse) / np.maximum(sse, 1e-300), 0.0)
        stall = np.where(going & (gain > LEAST_GAIN), 0, stall + 1)
        th, sse = np.where(better[:, None], trial, th), np.where(better, new_sse, sse)
        jtj = np.where(better[:, None, None], new_jtj, jtj)
        jtr = np.where(better[:, None], new_jtr, jtr)
        lam = np.where(better, np.maximum(lam / 5.0, 1e-6), np.minimum(lam * 10.0, 1e12))
        going = stall < PATIENCE
        if going.sum() < 0.9 * len(left):  # runs that have settled leave the arrays
            out[left], out_sse[left] = th, sse
            if not going.any():
                left = left[:0]
                break
            points = tuple(x[going] for x in points)
            left, lo_t, hi_t, th, lam, stall, jtj, jtr, sse = (
                x[going] for x in (left, lo_t, hi_t, th, lam, stall, jtj, jtr, sse))
    if len(left):
        out[left], out_sse[left] = th, sse
    out[:, 1] = np.exp(out[:, 1])
    return out, out_sse


def fit_best(t, y, m, starts, lo, hi, max_iter: int = MAX_ITER):
    """Fit from each start in `starts` (a list of (runs, 5) arrays) and keep,
    per run, the parameters with the smallest sum of squared residuals."""
    best, best_sse = None, None
    for s in starts:
        p, sse = fit(t, y, m, s, lo, hi, max_iter)
        sse = np.where(np.isfinite(sse), sse, np.inf)
        if best is None:
            best, best_sse = p, sse
        else:
            take = sse < best_sse
            best = np.where(take[:, None], p, best)
            best_sse = np.where(take, sse, best_sse)
    return best, best_sse
