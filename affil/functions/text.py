"""Text columns of the published statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_LIMIT = 100
SIZE_UNITS = ["B", "KB", "MB", "GB", "TB", "PB"]


def error_label(error: Column) -> Column:
    """Failure label: 'unknown' for a missing or empty error; longer than 100
    characters is cut to 100 followed by '...'; no trimming or case change."""
    return (F.when(error.isNull() | (error == ""), F.lit("unknown"))
            .when(F.length(error) > LABEL_LIMIT,
                  F.concat(F.substring(error, 1, LABEL_LIMIT), F.lit("...")))
            .otherwise(error))


def size_human(size_bytes: Column) -> Column:
    """Bytes scaled by 1024 until below 1024, two decimals and a unit, e.g. '1.50 KB'."""
    b = size_bytes.cast("double")
    expr = None
    for power, unit in enumerate(SIZE_UNITS):
        scaled = F.format_string(f"%.2f {unit}", b / float(1024 ** power))
        if power == len(SIZE_UNITS) - 1:
            expr = expr.otherwise(scaled)
        else:
            cond = b < float(1024 ** (power + 1))
            expr = F.when(cond, scaled) if expr is None else expr.when(cond, scaled)
    return expr


# White space folded by ``folded_text``: ASCII white space, the no-break space
# and the ideographic space.
FOLD_SPACE = "[ \\t\\n\\r\\f\\u000b\\u00a0\\u3000]"


def folded_text(text: Column) -> Column:
    """Case- and space-insensitive form of a string: runs of white space become
    one space, leading and trailing white space is removed, letters are
    lower-cased.  Accents and other characters are kept as they are."""
    collapsed = F.regexp_replace(text, F.lit(f"{FOLD_SPACE}+"), F.lit(" "))
    trimmed = F.regexp_replace(collapsed, F.lit("^ | $"), F.lit(""))
    return F.lower(trimmed)
