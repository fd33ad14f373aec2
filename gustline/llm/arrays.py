"""Building blocks for work on the arrays of one row, in built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SubstringFn = Callable[[Column, Column], Column]

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums, maxima or the like of an integer array.

    Each step doubles the reach, which takes n log n time where appending would take n squared.
    """

    def widen(partial: Column, bit: Column) -> Column:
        def include_earlier(value: Column, place: Column) -> Column:
            earlier = F.get(
                partial, place - F.call_function("shiftleft", F.lit(1), bit)
            )
            return F.coalesce(combine(earlier, value), value)

        return F.transform(partial, include_earlier)

    def scan(start: Column) -> Column:
        last_bit = F.length(F.bin(F.size(start))) - 1
        return F.aggregate(F.sequence(F.lit(0), last_bit), start, widen)

    return let(values, scan)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches, as structs of ``start``, ``end`` and ``value``.

    Positions count code points from 0. The pattern must not match the empty text.
    """

    def locate(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        strides = F.zip_with(
            gaps, found, lambda gap, value: F.length(gap) + F.length(value)
        )
        located = F.zip_with(
            prefix_scan(strides, lambda earlier, later: earlier + later),
            found,
            lambda end, value: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(found) > 0, located).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def with_fast_substring(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """``body(excerpt)``, where ``excerpt(start, end)`` cuts the text by code points from 0.

    ``substring`` walks UTF-8 from the beginning for every cut. A fixed-width copy makes each cut
    cost only its own length.
    """

    def cutting(wide: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            piece = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), piece), "UTF-32")

        return body(excerpt)

    return let(F.encode(text, "UTF-32"), cutting)
