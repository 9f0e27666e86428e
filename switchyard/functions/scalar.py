"""Column functions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. The one exception is ``java_double_text``, which formats
doubles the way Java prints them and runs as an Arrow-batched pandas UDF on
small result tables only.
"""

from __future__ import annotations

import math
import re
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def device_of(interface: ColumnOrName) -> Column:
    """Device part of an interface name: the text before the first colon."""
    return F.substring_index(_c(interface), ":", 1)


def qualified_name(device: ColumnOrName, port: ColumnOrName) -> Column:
    """Interface name ``device:port``."""
    return F.concat(_c(device), F.lit(":"), _c(port))


def clean_name(name: ColumnOrName) -> Column:
    """Remove every backslash, undoing JSON's ``\\/`` escaping; NULL stays NULL."""
    return F.replace(_c(name), F.lit("\\"), F.lit(""))


def micros_to_ts(micros: ColumnOrName) -> Column:
    """Record time (microseconds since 1970) as a timestamp."""
    return F.timestamp_micros(_c(micros))


def latency_us(depth: ColumnOrName, speed: ColumnOrName) -> Column:
    """Queueing delay in microseconds of ``depth`` bytes on a link of ``speed`` bits/s.

    Computed in doubles as depth * 8 * 10^6 / speed; NULL when the speed is
    NULL or 0 instead of an infinity or NaN.
    """
    sp = _c(speed)
    return F.when(sp.isNull() | (sp == 0), F.lit(None).cast("double")).otherwise(
        _c(depth).cast("double") * F.lit(8.0) * F.lit(1e6) / sp.cast("double")
    )


def pad_series(arr: ColumnOrName, n: int | None, zero: Column) -> Column:
    """Append ``zero`` to an array up to ``n`` elements; never truncates.

    ``n=None`` returns the array unchanged.
    """
    a = _c(arr)
    if n is None:
        return a
    return F.concat(a, F.array_repeat(zero, F.greatest(F.lit(0), F.lit(n) - F.size(a))))


_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def interval_micros(text: str) -> int:
    """Length of a fixed interval such as ``"5 seconds"`` or ``"1 day"`` in microseconds."""
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", text.lower())
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"unsupported interval: {text!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def slot_start_micros(micros: ColumnOrName, every_us: int) -> Column:
    """Start (microseconds) of the slot ``[start, start+every)`` aligned to 1970 that holds ``micros``."""
    m = _c(micros)
    return m - F.pmod(m, F.lit(every_us))


def _java_double(x: float) -> str:
    """Java's ``Double.toString``: shortest round-trip digits, plain from 10^-3 to 10^7."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digits, exp = Decimal(repr(x)).normalize().as_tuple()
    ds = "".join(map(str, digits))
    sci = len(ds) - 1 + exp
    head = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            return head + ds + "0" * exp + ".0"
        point = len(ds) + exp
        if point > 0:
            return head + ds[:point] + "." + ds[point:]
        return head + "0." + "0" * (-point) + ds
    return head + ds[0] + "." + (ds[1:] or "0") + "E" + str(sci)


@F.pandas_udf(T.StringType())
def java_double_text(x: pd.Series) -> pd.Series:
    """Doubles printed as Java prints them (``20.0``, ``9.6``, ``8.0E-4``); NULL stays NULL."""
    return x.map(lambda v: None if v is None or pd.isna(v) else _java_double(float(v)))


def top_label(interface: ColumnOrName, latency: ColumnOrName) -> Column:
    """Dashboard label ``"<interface>: <latency>"``; a NULL latency prints as ``null``."""
    return F.concat(_c(interface), F.lit(": "), F.coalesce(java_double_text(_c(latency)), F.lit("null")))


# Ship this module's helpers to Python workers by value, so executors can
# run the UDF above without the package being installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
