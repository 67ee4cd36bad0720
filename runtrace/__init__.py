"""runtrace: Spark jobs for short multivariate run time series.

The package turns a long table of bioreactor samples (one row per run and
sample time) into cleaned runs, per-run features, control paths, model inputs,
models and scores.  Every job is a DataFrame plan; Python workers are used only
where a built-in expression cannot state the computation (curve fits, the
sequence model and a few per-run reducers).
"""

from runtrace.roles import RunRoles

__all__ = ["RunRoles"]
