"""Exception types and argument validation helpers."""


class SchemaError(ValueError):
    """Raised when a table does not match its declared schema."""


class EmptyVocabularyError(ValueError):
    """Raised when no item meets the minimum frequency for training."""


class VocabularyTooLargeError(ValueError):
    """Raised when the vocabulary's weights exceed the model size limit."""


class ModelFormatError(ValueError):
    """Raised when a saved model has an unknown format or does not match its metadata."""


def require_positive(**values: float | None) -> None:
    """Raise ``ValueError`` unless every keyword argument is positive or ``None``."""
    for name, value in values.items():
        if value is not None and not value > 0:
            raise ValueError(f"{name} must be above zero, not {value}")


def require_fraction(**values: float) -> None:
    """Raise ``ValueError`` unless every keyword argument is in the range (0, 1]."""
    for name, value in values.items():
        if not 0 < value <= 1:
            raise ValueError(f"{name} must be above 0 and at most 1, not {value}")


def require_choice(name: str, value: str, choices) -> None:
    """Raise ``ValueError`` unless ``value`` is one of ``choices``."""
    if value not in choices:
        raise ValueError(
            f"unknown {name} {value!r}; choose one of {', '.join(choices)}"
        )
