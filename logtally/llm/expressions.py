"""Column expressions for the operators that run without Python on the executors."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = r"[\p{L}\p{N}\p{M}]"
WORD = f"{WORD_CHARACTER}+"

Slicer = Callable[[Column, Column], Column]


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used, even in a lambda."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each integer combined with all before it, starting from 0, in log2(n) sweeps of the array."""

    def sweep(totals: Column, power: Column) -> Column:
        distance = F.pow(2, power).cast("int")
        return F.transform(
            totals,
            lambda own, place: combine(
                own, F.zeroifnull(F.get(totals, place - distance))
            ),
        )

    def sweeps(start: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(start) + 1))), start, sweep
        )

    return let(values.cast("array<int>"), sweeps)


def find_all(text: Column, pattern: str) -> Column:
    """The leftmost matches that do not overlap, as (start, end, value) in code points."""

    def locate(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        steps = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            values,
            prefix_scan(steps, lambda one, other: one + other),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def with_slices(text: Column, use: Callable[[Slicer], Column]) -> Column:
    """``use(cut)``, where ``cut(start, end)`` gives those code points of ``text``.

    ``substring`` walks a text from its beginning on every call. At four bytes per code point, a cut
    costs only its own length.
    """
    byte_order_mark = F.lit(b"\x00\x00\xfe\xff")

    def cutter(wide: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            piece = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(byte_order_mark, piece), "UTF-32")

        return use(cut)

    return let(F.encode(text, "UTF-32"), cutter)
