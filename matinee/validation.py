"""Argument and result validation with actionable error messages."""

from collections.abc import Collection, Iterable


class DataCheckError(ValueError):
    """Raised when a data quality check that guards a job's output fails."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise ``ValueError`` if any required columns are missing, listing them in sorted order."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise ValueError(f"{dataset_name} lacks required columns: {', '.join(missing)}")


def require_positive(**values: float) -> None:
    """Raise ``ValueError`` unless every value is greater than 0."""
    for name, value in values.items():
        if not value > 0:
            raise ValueError(f"{name} must be above 0, got {value}")


def require_at_least(minimum: float, **values: float | None) -> None:
    """Raise ``ValueError`` unless every value is at least ``minimum``; unset options (``None``) are skipped."""
    for name, value in values.items():
        if value is not None and not value >= minimum:
            raise ValueError(f"{name} must be at least {minimum}, got {value}")


def require_fraction(**values: float) -> None:
    """Raise ``ValueError`` unless every value is in the range [0, 1]."""
    for name, value in values.items():
        if not 0 <= value <= 1:
            raise ValueError(f"{name} must lie from 0 to 1, got {value}")


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    """Raise ``ValueError`` unless ``value`` is one of ``choices``."""
    if value not in choices:
        raise ValueError(f"unknown {name} {value!r}; choose from {', '.join(choices)}")
