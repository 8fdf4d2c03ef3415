"""Column expressions for extracting regex matches and their offsets."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    from_json,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it for each array element."""
    return transform(F.array(value), body)[0]


def constant_struct_array(records: Sequence[Mapping], fields: str) -> Column:
    """Build an array of structs as a single constant in the query plan, regardless of the number of records."""
    return from_json(lit(json.dumps(records)), f"array<struct<{fields}>>")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array. The stride doubles at each step, for O(n log n) total work."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def build_steps(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return let(values, lambda array: aggregate(build_steps(array), array, scan_step))


def matches(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column]
) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and the matched text (``found``).

    Offsets are cumulative sums of ``length_fn`` over matches and gaps. The pattern must not match the empty string.
    """

    def locate_matches(hits: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(hits))
        ends = prefix_scan(
            zip_with(gaps, hits, lambda gap, hit: length_fn(gap) + length_fn(hit)),
            lambda a, b: a + b,
        )
        return when(size(hits) > 0, zip_with(hits, ends, build_span)).otherwise(
            F.array()
        )

    def build_span(hit: Column, end: Column) -> Column:
        return struct(
            (end - length_fn(hit)).alias("start"), end.alias("end"), hit.alias("found")
        )

    return let(regexp_extract_all(text, pattern, 0), locate_matches)
