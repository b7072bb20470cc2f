"""Score candidate PII spans with gradient-boosted trees, filter them by calibrated thresholds, and redact them.

Detection and redaction run per row in the JVM, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import collect_bounded
from lakeloom.llm.pii.arrays import let, named, prefix_scan
from lakeloom.llm.pii.boosting import (
    FeatureSetCounts,
    Tree,
    fit_calibration,
    fit_trees,
    build_margin_sql,
    predict_margins,
    sigmoid,
)
from lakeloom.llm.pii.candidates import PII_KINDS, propose
from lakeloom.llm.runtime import unique_column_name, valid_utf8_text

TARGET_PRECISION = 0.98
CALIBRATION_FOLDS = 4
MAX_FEATURE_SETS = 200_000
# Minimum intersection over union (IoU) with an annotated span for a candidate to be labeled positive.
MIN_OVERLAP = 0.8

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


@dataclass(frozen=True)
class Detector:
    """Boosted trees, the linear calibration of their margin, and a probability threshold for each of ``PII_KINDS``."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: list[float]

    def chance_sql(self, features: str) -> str:
        return f"1 / (1 + exp(-({self.slope!r}D * {build_margin_sql(self.trees, features)} + {self.intercept!r}D)))"


def train_detector(
    examples: DataFrame, target_precision: float = TARGET_PRECISION
) -> Detector:
    """Train a detector on rows of ``text`` annotated with the ``spans`` (``start``, ``end``) of all their PII.

    A quarter of the texts is held out of tree training and used to calibrate margins into probabilities. Each PII
    kind gets the lowest threshold, at least 0.5, that reaches ``target_precision`` on this holdout set.
    """
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    candidates_df = examples.select(
        is_holdout.alias("unseen"), "spans", F.inline(let(_text_or_empty(), propose))
    )
    intersection_sql = "least(s.end, end) - greatest(s.start, start)"
    union_sql = "greatest(s.end, end) - least(s.start, start)"
    is_positive_sql = f"coalesce(exists(spans, s -> {intersection_sql} >= {MIN_OVERLAP} * ({union_sql})), false)"
    counts_df = candidates_df.groupBy("unseen", "kind", "features").agg(
        F.count_if(F.expr(is_positive_sql)), F.count("*")
    )
    rows = sorted(collect_bounded(counts_df, "sets of features", MAX_FEATURE_SETS))
    held_out, kinds, features, positives, totals = (
        np.array(rows, np.int64).reshape(-1, 5).T
    )

    def select_counts(mask: np.ndarray) -> FeatureSetCounts:
        return FeatureSetCounts(
            features[mask], positives[mask], (totals - positives)[mask]
        )

    trees = fit_trees(select_counts(held_out == 0))
    calibration_counts = select_counts(held_out == 1)
    slope, intercept = fit_calibration(
        predict_margins(trees, calibration_counts.features), calibration_counts
    )
    counts_by_kind = (
        select_counts((held_out == 1) & (kinds == kind))
        for kind in range(len(PII_KINDS))
    )
    scored_by_kind = (
        (sigmoid(slope * predict_margins(trees, counts.features) + intercept), counts)
        for counts in counts_by_kind
    )
    thresholds = [
        _select_threshold(probabilities, counts, target_precision)
        for probabilities, counts in scored_by_kind
    ]
    return Detector(trees, slope, intercept, thresholds)


def detect_pii(
    docs: DataFrame, detector: Detector, output_col: str = "spans"
) -> DataFrame:
    """Add or replace a column of PII spans (``kind``, ``start``, ``end``, ``base``, ``score``), sorted by start and kind.

    Offsets are zero-based code points, with an exclusive end. Base spans (email addresses, IP addresses, card numbers
    and international phone numbers that pass validation) are always kept, even if they overlap. Any other span is
    kept if its score exceeds the threshold for its kind and no other selected span fully contains it.

    The full text is scanned, and null or empty text has no spans. Rows are processed independently, including
    duplicates. Empty input produces empty output.
    """
    probability_sql = detector.chance_sql("bits")
    scored_spans_sql = f"zip_with({output_col}, transform({output_col}.features, bits -> {probability_sql}), (own, score) -> struct(own, score))"
    scored_df = docs.withColumn(output_col, let(_text_or_empty(), propose)).withColumn(
        output_col, F.expr(scored_spans_sql)
    )
    accepted_spans = F.filter(
        output_col,
        lambda span: span.own.base
        | (span.score > F.lit(detector.thresholds)[span.own.kind]),
    )
    return scored_df.withColumn(output_col, _drop_nested_model_spans(accepted_spans))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each span that ``detect_pii`` finds in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. All rows and other columns are preserved. Text without spans,
    including null text, is left unchanged.
    """
    spans_col = unique_column_name(docs, "spans")

    def redact_text(spans: Column) -> Column:
        # UTF-32 is fixed-width, so a substring can be extracted without scanning the text from the start.
        encoded = F.encode(_text_or_empty(), "UTF-32")
        redacted = let(
            encoded,
            lambda utf32_text: let(
                _running_max_ends(spans),
                lambda max_ends: _replace_spans(utf32_text, spans, max_ends),
            ),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))

    return (
        detect_pii(docs, detector, spans_col)
        .withColumn("text", let(F.col(spans_col), redact_text))
        .drop(spans_col)
    )


def _text_or_empty() -> Column:
    return F.coalesce(valid_utf8_text(), F.lit(""))


def _select_threshold(
    probabilities: np.ndarray, counts: FeatureSetCounts, target_precision: float
) -> float:
    for threshold in np.unique(
        np.append(probabilities[probabilities > 0.5], 0.5)
    ).tolist():
        selected = probabilities > threshold
        if (
            counts.true[selected].sum()
            >= target_precision * (counts.true + counts.false)[selected].sum()
        ):
            return threshold
    return 1.0


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _drop_nested_model_spans(scored_spans: Column) -> Column:
    def add_nesting_sort_key(span: Column) -> Column:
        fields = {
            "start": span.own.start,
            "shortness": -span.own.end,
            "added": ~span.own.base,
            "kind": span.own.kind,
        }
        return named(**fields, end=span.own.end, score=span.score)

    def drop_nested(spans: Column) -> Column:
        return let(
            _running_max_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: ~span.added | (span.end > max_ends[i])
            ),
        )

    def add_output_sort_key(span: Column) -> Column:
        fields = {
            "kind": F.lit(list(PII_KINDS))[span.kind],
            "start": span.start,
            "end": span.end,
            "base": ~span.added,
        }
        return F.struct(
            span.start, span.kind, named(**fields, score=span.score).alias("shown")
        )

    selected_spans = let(
        F.sort_array(F.transform(scored_spans, add_nesting_sort_key)), drop_nested
    )
    return F.sort_array(F.transform(selected_spans, add_output_sort_key))["shown"]


def _replace_spans(utf32_text: Column, spans: Column, max_ends: Column) -> Column:
    def decode_slice(start: Column, end: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
        return F.decode(
            F.concat(
                F.lit(_BYTE_ORDER_MARK),
                utf32_text.substr(4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    def build_redacted_segment(span: Column, i: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        return F.when(
            span.start >= max_ends[i],
            F.concat(decode_slice(max_ends[i], span.start), placeholder),
        )

    trailing_text = decode_slice(
        F.element_at(max_ends, -1), (F.length(utf32_text) / 4).cast("int")
    )
    return F.concat(
        F.array_join(F.transform(spans, build_redacted_segment), ""), trailing_text
    )
