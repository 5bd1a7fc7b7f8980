"""Message templates with ``${name}`` placeholders, rendered as one Spark expression."""

from collections.abc import Mapping
from string import Template

from pyspark.sql import Column
from pyspark.sql import functions as F


class TemplateError(ValueError):
    """Raised when a template has an invalid or unknown placeholder."""


def render(template: str, fields: Mapping[str, Column], fallback: str) -> Column:
    """Render ``template`` for each row, substituting ``fallback`` for nulls.

    ``$$`` escapes a dollar sign. Values are inserted literally in a single pass, so placeholders
    and percent signs inside a value are not expanded. The template is validated eagerly, before
    any data is read.
    """
    parsed = Template(template.replace("%", "%%"))
    if not parsed.is_valid():
        raise TemplateError(
            "the template has a '$' that starts no placeholder; write it as '$$'"
        )
    placeholders = parsed.get_identifiers()
    if unknown := sorted(set(placeholders) - set(fields)):
        raise TemplateError(
            f"unknown placeholders {unknown}; choose from {sorted(fields)}"
        )
    format_str = parsed.substitute(
        {name: f"%{index}$s" for index, name in enumerate(placeholders, start=1)}
    )
    values = [
        F.coalesce(fields[name].cast("string"), F.lit(fallback))
        for name in placeholders
    ]
    return F.format_string(format_str, *values)
