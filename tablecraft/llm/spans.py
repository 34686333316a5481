"""Find, extract and replace text spans using built-in Spark functions.

A span is a struct with a ``start`` and an exclusive ``end``, both zero-based code point offsets.
No expression here rescans the text per span, so large texts with many spans stay cheap.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SubstringFn = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _powers_of_two(values: Column) -> Column:
    """Return the powers of two up to the array's size, in descending order."""
    max_power = F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    return F.transform(
        F.sequence(max_power, F.lit(0)), lambda power: F.pow(2, power).cast("int")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-negative integer array in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    return let(
        values, lambda bound: F.aggregate(_powers_of_two(bound), bound, scan_step)
    )


def sorted_contains(values: Column, item: Column) -> Column:
    """Check whether a sorted array contains ``item``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(values, index + step) <= item, index + step).otherwise(
            index
        )

    return F.get(
        values, F.aggregate(_powers_of_two(values), F.lit(0), advance)
    ).eqNullSafe(item)


def find_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as spans with a ``value``."""

    def locate(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(values, prefix_scan(lengths, lambda a, b: a + b), to_span)

    def to_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        matches,
        lambda bound: F.when(F.size(bound) > 0, locate(bound)).otherwise(F.array()),
    )


def with_substrings(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Return ``body(substring)``, where ``substring(start, end)`` slices in O(end - start) time.

    Finding an offset in UTF-8 requires scanning from the start, so the text is first encoded as
    fixed-width UTF-32.
    """

    def make_substring_fn(utf32: Column) -> SubstringFn:
        def substring(start: Column, end: Column) -> Column:
            part = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            # The decoder strips a leading BOM, so prepend one to preserve any BOM in the text.
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), part), "UTF-32")

        return substring

    return let(F.encode(text, "UTF-32"), lambda utf32: body(make_substring_fn(utf32)))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span, width)``.

    Spans must be sorted by start and may overlap: ``width`` is the length not already covered by
    earlier spans, and fully covered spans are skipped.
    """

    def splice(bound_spans: Column, max_ends: Column, substring: SubstringFn) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            start = F.greatest(span["start"], prev_end)
            segment = F.concat(
                substring(prev_end, start), replacement(span, span["end"] - start)
            )
            return F.when(span["end"] > prev_end, segment)

        suffix = substring(F.array_max(max_ends), F.length(text))
        return F.concat(
            F.array_join(F.transform(bound_spans, build_segment), ""), suffix
        )

    def apply_replacements(bound: Column) -> Column:
        max_ends = prefix_scan(bound["end"], F.greatest)
        result = let(
            max_ends,
            lambda ends: with_substrings(text, lambda fn: splice(bound, ends, fn)),
        )
        return F.when(F.size(bound) > 0, result).otherwise(text)

    return let(spans, apply_replacements)


def span_placeholder(span: Column) -> Column:
    """Format a span's kind as a placeholder, such as ``[EMAIL]``."""
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
