"""Column expressions for formatting message text."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "n/a"

_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def render_template(template: str, **fields: Column) -> Column:
    """Substitute the ``{name}`` placeholders in a template, rendering null fields as :data:`MISSING`."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is None:
            continue
        if name not in fields:
            raise ValueError(
                f"Unknown template field {name!r}; choose from {sorted(fields)}"
            )
        parts.append(F.coalesce(fields[name].cast("string"), F.lit(MISSING)))
    return F.concat(*parts)


def escape_html(text: Column) -> Column:
    """Escape text for use inside an HTML element or a double-quoted attribute."""
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def format_decimal(value: Column) -> Column:
    """Format a number with up to three decimal places, avoiding scientific notation such as ``1.0E7``."""
    formatted = F.format_string("%.3f", value.cast("double"))
    return F.when(value.isNotNull(), F.regexp_replace(formatted, r"\.?0{1,3}$", ""))


def format_signed_percent(pct: Column) -> Column:
    """Format a percentage with a sign and two decimal places, such as ``+12.50%``."""
    return F.when(pct.isNotNull(), F.format_string("%+.2f%%", pct))


def format_timestamp_minutes(ts: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm``; ``date_format`` would shift times in a DST gap."""
    return F.substring_index(ts.cast("string"), ":", 2)
