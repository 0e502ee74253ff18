"""Expressions on arrays of spans: structs of ``kind``, ``start`` and ``end``, in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.llm.expressions import let


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def redact(text: Column, spans: Column, replacement: str = "[REDACTED]") -> Column:
    """Replace each region of ``text`` covered by spans with ``replacement``. Spans may overlap."""

    def replace_spans(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        # With starts and ends sorted separately, gaps occur where a start exceeds the previous end.
        gaps = F.zip_with(
            F.array_prepend(ends, 0),
            F.array_append(starts, F.length(text)),
            lambda gap_start, gap_end: F.substr(
                text, gap_start + 1, gap_end - gap_start
            ),
        )
        segments = F.filter(
            gaps, lambda gap, i: (gap != "") | (i == 0) | (i == F.size(starts))
        )
        return F.array_join(segments, replacement)

    bounds = F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return F.when(text.isNotNull(), let(bounds, replace_spans))
