"""Finding and redacting personal data: generators propose spans, and calibrated boosted trees choose among them.

The trees are evaluated as a SQL expression, so the whole scan is built-in functions on one row, without a shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    create_map,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from doorstep.llm.columns import let, running, text_or_empty
from doorstep.llm.span_candidates import candidate_spans
from doorstep.llm.span_model import SpanModel

# Minimum calibrated probability for redacting a span. Lower for kinds where a false negative is more harmful.
THRESHOLDS = {"email": 0.5, "ip": 0.7, "card": 0.4, "phone": 0.6, "national_id": 0.4}


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` before each span, followed by the overall maximum. Spans must be sorted by start."""
    return running(spans["end"], greatest)


def _select_spans(model: SpanModel, thresholds: Mapping[str, float]) -> Column:
    """Select confirmed ``candidates``, plus those that meet their threshold and lie within no other selected span."""
    threshold_map = create_map(
        *[lit(part) for entry in thresholds.items() for part in entry]
    ).cast("map<string, double>")

    def score_candidate(candidate: Column, margin: Column) -> Column:
        fields = [
            candidate[name].alias(name)
            for name in ("start", "end", "kind", "confirmed")
        ]
        sort_key = array(
            candidate["start"], -candidate["end"], (~candidate["confirmed"]).cast("int")
        )
        span = struct(*fields, model.probability(margin).alias("probability"))
        return struct(sort_key.alias("order"), span.alias("span"))

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda s, i: s["confirmed"] | (s["end"] > max_ends[i])
            ),
        )

    margins = expr(f"transform(candidates, candidate -> {model.margin})")
    sorted_spans = sort_array(zip_with("candidates", margins, score_candidate))["span"]
    return let(
        F.filter(
            sorted_spans,
            lambda s: s["confirmed"] | (s["probability"] >= threshold_map[s["kind"]]),
        ),
        drop_nested_spans,
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a tag such as ``[EMAIL]``. Overlapping spans share the first span's tag."""

    def build_redacted_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return concat_ws(
                "",
                transform(sequence(start, end), lambda i: when(i < end, characters[i])),
            )

        def build_segment(span: Column, i: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), tag),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            slice_text(element_at(max_ends, -1), size(characters)),
        )

    redacted = let(
        split(text, ""),
        lambda characters: let(
            _running_max_end(spans),
            lambda max_ends: build_redacted_text(characters, max_ends),
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def find_personal_data(
    documents: DataFrame, model: SpanModel, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Per input row: ``doc_id``, its ``spans`` of personal data in order of their start, and the ``redacted_text``.

    A span has ``start``, ``end`` (code points, end exclusive), ``kind``, ``confirmed`` and ``probability``. Spans that
    a format's own check confirms always stay; the model adds those that reach their kind's threshold.

    A null or empty text has no spans and stays as it is. Ids are only carried along, so they may be null or repeated.
    Texts may have any length, other columns are ignored, and no rows give none.
    """
    with_candidates = documents.select(
        "doc_id", "text", candidate_spans(text_or_empty()).alias("candidates")
    )
    with_spans = with_candidates.select(
        "doc_id",
        "text",
        explode(array(_select_spans(model, thresholds))).alias("spans"),
    )
    return with_spans.select(
        "doc_id",
        "spans",
        redact_spans(col("text"), col("spans")).alias("redacted_text"),
    )
