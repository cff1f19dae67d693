"""Column expressions used across the jobs.

All are built from ``pyspark.sql.functions`` so they compile into whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import ts_literal

# Text forms of booleans accepted in change-log payloads; anything else is
# missing.  A plain cast would wrongly read 'no' as false.
TRUE_TEXT = ("true", "True", "TRUE", "T")
FALSE_TEXT = ("false", "False", "FALSE", "F")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(text: str) -> Column:
    """A UTC instant as a timestamp literal."""
    return F.expr(ts_literal(text))


def is_json_object(c: str | Column) -> Column:
    """True when the text is a complete, valid JSON object.

    ``json_object_keys`` parses the whole outermost object and returns NULL
    for truncated or otherwise invalid text (and for non-object JSON).
    """
    return F.json_object_keys(col_of(c)).isNotNull()


def is_json(c: str | Column) -> Column:
    """True when the text is one complete JSON value of any type.  Inside an
    array and inside an object it must be a single element, which no trailing
    text survives."""
    c = col_of(c)
    return F.coalesce(
        (F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1)
        & F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull(), F.lit(False))


def json_value(c: str | Column, key: str = "value") -> Column:
    """Text of a top-level key of a JSON object; NULL if the text is invalid,
    the key is missing or its value is JSON null."""
    c = col_of(c)
    return F.when(is_json_object(c), F.get_json_object(c, f"$.{key}"))


def parse_logical(c: str | Column) -> Column:
    """Boolean from the text forms in ``TRUE_TEXT`` / ``FALSE_TEXT``."""
    c = col_of(c)
    return (F.when(c.isin(*TRUE_TEXT), F.lit(True))
            .when(c.isin(*FALSE_TEXT), F.lit(False)))


def parse_timestamp(c: str | Column) -> Column:
    """ISO text (optional fraction, optional offset or Z) to a timestamp;
    text that does not parse is missing."""
    return F.try_to_timestamp(col_of(c))


def format_timestamp(c: str | Column, iso: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, or with ``T`` between date and time."""
    pattern = "yyyy-MM-dd'T'HH:mm:ss" if iso else "yyyy-MM-dd HH:mm:ss"
    return F.date_format(col_of(c), pattern)


def add_interval(c: str | Column, n: int, unit: str) -> Column:
    """Add whole days, hours, minutes or seconds to a timestamp."""
    kwargs = {"days": 0, "hours": 0, "mins": 0, "secs": 0}
    key = {"day": "days", "hour": "hours", "minute": "mins", "second": "secs"}[unit]
    kwargs[key] = n
    return col_of(c) + F.make_dt_interval(
        F.lit(kwargs["days"]), F.lit(kwargs["hours"]), F.lit(kwargs["mins"]),
        F.lit(kwargs["secs"]))


def truncate(c: str | Column, grain: str) -> Column:
    """Clock-aligned UTC bucket start for ``hour``, ``minute`` or ``second``."""
    return F.date_trunc(grain, col_of(c))


def label_period(ts: str | Column, cutover: str) -> Column:
    """``pre_exp`` strictly before the cutover, else ``during_exp``."""
    return F.when(col_of(ts) < ts_lit(cutover), "pre_exp").otherwise("during_exp")


def label_completion(state: str | Column) -> Column:
    """``not_finished`` for the initial state; anything else, NULL included,
    is ``finished``."""
    return (F.when(col_of(state) == "initial", "not_finished")
            .otherwise("finished"))


def label_change_phase(changed_at: str | Column,
                       published_at: str | Column) -> Column:
    """``after_pub`` if the change is later than publication, ``before_pub``
    if earlier or equal, NULL when there is no change time."""
    changed_at, published_at = col_of(changed_at), col_of(published_at)
    return (F.when(changed_at > published_at, "after_pub")
            .when(changed_at <= published_at, "before_pub"))


def presence_flag(c: str | Column) -> Column:
    """``yes`` if the value exists, else ``no``."""
    return F.when(col_of(c).isNull(), "no").otherwise("yes")


def encode_factor(c: str | Column, levels: list) -> Column:
    """Position of the value in a fixed level list (baseline 0); NULL if the
    value is not listed.  Levels are compared exactly."""
    c = col_of(c)
    expr = None
    for i, level in enumerate(levels):
        cond = c == F.lit(level)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")
