"""Normalisation of model, scenario and preset names, and run ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Training-data scenarios and augmentation presets of the study.
SCENARIOS = ("E1", "E2", "E3", "E4")
PRESETS = ("A1", "A2", "A3", "A4")


def clean_level(c) -> Column:
    """Scenario and preset names are trimmed and upper-cased (' e1 ' -> 'E1')."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def clean_model(c) -> Column:
    """Model names are trimmed and lower-cased."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def run_id(model, experiment, augmentation) -> Column:
    """``model__experiment__augmentation`` with '/' turned into '_'."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (model, experiment, augmentation)]
    return F.translate(F.concat_ws("__", *cols), "/", "_")


def scenario_of_run(run_id_col="run_id") -> Column:
    """The cleaned scenario part of ``model__experiment__augmentation``; null if the id has no such part.

    Counted from the right, so a model name that itself contains '__' still parses.
    """
    parts = F.split(F.col(run_id_col) if isinstance(run_id_col, str) else run_id_col, "__")
    return F.when(F.size(parts) >= 3, clean_level(F.element_at(parts, -2)))


def clean_level_value(name: str, allowed: tuple[str, ...], what: str) -> str:
    """Driver-side check of one parameter value, with the same cleaning rule."""
    v = (name or "").strip(" ").upper()
    if v not in allowed:
        raise ValueError(f"unknown {what} {name!r}; expected one of {', '.join(allowed)}")
    return v
