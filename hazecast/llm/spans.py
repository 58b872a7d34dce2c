"""Column expressions for arrays of spans: a ``kind``, a ``start`` and an exclusive ``end`` in code points."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    concat,
    concat_ws,
    greatest,
    lit,
    struct,
    substr,
    transform,
    when,
)


def format_spans(spans: Column) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``<kind>``. Overlapping spans share the first span's placeholder."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substr(text, acc.end + 1, span.start - acc.end)
        with_placeholder = concat(acc.text, gap, lit("<"), span.kind, lit(">"))
        redacted = when(span.start >= acc.end, with_placeholder).otherwise(acc.text)
        return struct(redacted.alias("text"), greatest(acc.end, span.end).alias("end"))

    sorted_spans = array_sort(spans, lambda left, right: left.start - right.start)
    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(
        sorted_spans,
        initial,
        redact_span,
        lambda acc: concat(acc.text, substr(text, acc.end + 1)),
    )
