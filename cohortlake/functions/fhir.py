"""FHIR-aware column expressions.

All of these are compositions of Spark built-ins, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# FHIR date-time text: a full date and time with an optional zone.
_DATETIME_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_ZONE_RE = r"(Z|[+-]\d{2}:\d{2})$"
# FHIR partial dates: YYYY, YYYY-MM or YYYY-MM-DD.
_DATE_RE = r"^\d{4}(-\d{2}(-\d{2})?)?$"
_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(c) -> Column:
    """Remove surrounding spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(_col(c), r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def fhir_instant(c, require_zone: bool = False) -> Column:
    """Parse FHIR date-time text to a timestamp instant.

    Text without a zone is read as UTC (never as the session zone). Partial
    dates give midnight UTC of the first day they name unless ``require_zone``
    is set, in which case only zoned date-times parse. Anything else is NULL.
    """
    s = _col(c)
    zoned = F.when(s.rlike(_ZONE_RE), s).otherwise(F.concat(s, F.lit("Z")))
    full = F.when(s.rlike(_DATETIME_RE), zoned.try_cast("timestamp"))
    if require_zone:
        # ISO 8601 lets seconds and the colon in the zone be left out.
        seconds = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-])", "$1:00$2")
        iso = F.regexp_replace(seconds, r"^(.{19}.*[+-]\d{2})(\d{2})$", "$1:$2")
        return F.when(iso.rlike(_DATETIME_RE) & iso.rlike(_ZONE_RE), iso.try_cast("timestamp"))
    partial = F.when(
        s.rlike(_DATE_RE),
        F.timestamp_micros(
            F.unix_date(s.try_cast("date")).cast("long") * F.lit(_MICROS_PER_DAY)
        ),
    )
    return F.coalesce(full, partial)


def fhir_date(c) -> Column:
    """Calendar date (UTC) of FHIR date or date-time text.

    A date-time with a zone gives the UTC date of its instant; one without a
    zone is read as UTC; ``YYYY-MM-DD``, ``YYYY-MM`` and ``YYYY`` give the first
    day they name; NULL or unparseable text gives NULL. The result does not
    depend on the session time zone.
    """
    s = _col(c)
    zoned = F.when(s.rlike(_ZONE_RE), s).otherwise(F.concat(s, F.lit("Z")))
    instant = zoned.try_cast("timestamp")
    from_datetime = F.date_from_unix_date(
        F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int")
    )
    return (
        F.when(s.rlike(_DATETIME_RE), from_datetime)
        .when(s.rlike(_DATE_RE), s.try_cast("date"))
    )


def patient_id_from_reference(c) -> Column:
    """Patient id inside a ``Patient/<id>`` or ``urn:uuid:<id>`` reference, else NULL."""
    r = _col(c)
    return (
        F.when(r.startswith("Patient/"), F.substring(r, 9, 1 << 30))
        .when(r.startswith("urn:uuid:"), F.substring(r, 10, 1 << 30))
    )


def finite_or_null(c) -> Column:
    """The value when it is a finite number; NULL for NULL, NaN and infinities."""
    x = _col(c)
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def first_coding(cc) -> Column:
    """First element of a CodeableConcept's coding list; NULL when empty or NULL."""
    return F.get(_col(cc).getField("coding"), 0)


def round_half_away(c, scale: int) -> Column:
    """Round to ``scale`` decimals, halves away from zero (SQL ``ROUND``)."""
    return F.round(_col(c), scale)


def leading_int(c, pos: int, length: int) -> Column:
    """Characters ``pos``..``pos+length-1`` (1-based) read as a long, NULL if they are not one."""
    s = F.substring(_col(c), pos, length)
    return F.when(s.rlike("^[0-9]{%d}$" % length), s.cast("long"))
