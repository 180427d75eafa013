"""Column expressions for decoding, normalising and displaying plant records.

Every function returns a ``Column`` built from Spark built-ins; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status codes of a visit and their labels; any other code, or NULL, is an error label.
STATUS_LABELS = {0: "WIP", 1: "Completed", 8: "Lot Out", 9: "Lot Remove"}
STATUS_ERROR = "---Error---"

# Defect-mode text meaning "no defect", and what it reads as after normalisation.
NO_DEFECT_CODE = "N/A"
NO_DEFECT_LABEL = "No Defective"
# Machine shown for defect runs that recorded none.
NO_MACHINE = "No M/C"

# Placeholders of the display views, one per report that can come back empty.
NO_MAINTENANCE_TEXT = "--- No maintenance data ---"
NO_MATERIAL_TEXT = "--- No Material data ---"
NO_DEFECT_TEXT = "--- No Defective ---"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def status_label(code: str | Column) -> Column:
    """Label of a status code: 0 WIP, 1 Completed, 8 Lot Out, 9 Lot Remove, else ---Error---."""
    c = _c(code)
    expr = None
    for value, label in STATUS_LABELS.items():
        expr = F.when(c == value, label) if expr is None else expr.when(c == value, label)
    return expr.otherwise(STATUS_ERROR)


def days_to_hours(days: str | Column) -> Column:
    """Fractional days to hours, rounded half away from zero to 2 decimals; NULL stays NULL."""
    return F.round(_c(days) * F.lit(24).cast("decimal(2,0)"), 2).cast("decimal(20,2)")


def days_to_hours_exact(days: str | Column) -> Column:
    """Fractional days times 24 as an exact decimal, unrounded."""
    return (_c(days) * F.lit(24).cast("decimal(2,0)")).cast("decimal(38,6)")


def display_time(ts: str | Column) -> Column:
    """12-hour display text such as ``05-01-24 01:07 PM`` (day-month-year)."""
    return F.date_format(_c(ts), "dd-MM-yy hh:mm a")


def normalize_mode(mode: str | Column) -> Column:
    """Replace every occurrence of the substring ``N/A`` with ``No Defective``; NULL stays NULL.

    Only that exact text is replaced, so ``n/a`` or ``N/A-X`` keep their own identity (the latter
    becomes ``No Defective-X``, which counts as a defect).
    """
    return F.replace(_c(mode), F.lit(NO_DEFECT_CODE), F.lit(NO_DEFECT_LABEL))


def default_machine(machine: str | Column) -> Column:
    """A NULL machine becomes ``No M/C``."""
    return F.coalesce(_c(machine), F.lit(NO_MACHINE))


def is_defect(normalized_mode: str | Column) -> Column:
    """True for a real defect: the normalised mode is neither NULL nor exactly ``No Defective``."""
    m = _c(normalized_mode)
    return m.isNotNull() & (m != F.lit(NO_DEFECT_LABEL))


def usable_part(part: str | Column) -> Column:
    """A material part that identifies something: neither NULL nor empty."""
    p = _c(part)
    return p.isNotNull() & (p != F.lit(""))


def null_if_empty(arr: str | Column) -> Column:
    """An empty array becomes NULL."""
    a = _c(arr)
    return F.when(F.size(a) > 0, a)


def upper_key(text: str | Column) -> Column:
    """Upper-cased lookup key of typed text, untrimmed."""
    return F.upper(_c(text))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def as_text(col: str | Column, placeholder: str) -> Column:
    """Display text of a column: its string value, or ``placeholder`` where it is NULL."""
    return F.coalesce(_c(col).cast("string"), F.lit(placeholder))
