r"""Serialization and parsing of rows in Hive's delimited text format with escaping.

Fields are delimited by U+0001. Backslashes and delimiters within a field are backslash-escaped,
and line feeds and carriage returns become ``\n`` and ``\r``. Null is ``\N``. Nothing is quoted.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "\x01"
NULL_FIELD = r"\N"
ESCAPES = {"\\": "\\\\", SEPARATOR: f"\\{SEPARATOR}", "\n": r"\n", "\r": r"\r"}

# Placeholders prevent double unescaping. The carriage return prefix never occurs in a raw line.
_ESCAPE_PLACEHOLDERS = {"\\": "\rb", SEPARATOR: "\rs", "\n": "\rn", "\r": "\rr"}


def to_line(columns: Iterable[str]) -> Column:
    """Serialize ``columns`` as a delimited line without a trailing newline."""
    escaped = (
        _replace_all(F.col(name).cast("string"), ESCAPES.items()) for name in columns
    )
    return F.concat_ws(
        SEPARATOR, *(F.coalesce(field, F.lit(NULL_FIELD)) for field in escaped)
    )


def parse_line(line: Column, schema: Mapping[str, str]) -> list[Column]:
    """Parse a delimited line into columns with the names and types in ``schema``."""
    masked = _replace_all(
        line, ((ESCAPES[char], marker) for char, marker in _ESCAPE_PLACEHOLDERS.items())
    )
    fields = F.split(masked, SEPARATOR)
    unescapes = [(marker, char) for char, marker in _ESCAPE_PLACEHOLDERS.items()]
    return [
        _replace_all(F.nullif(fields[index], F.lit(NULL_FIELD)), unescapes)
        .cast(dtype)
        .alias(name)
        for index, (name, dtype) in enumerate(schema.items())
    ]


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
