"""Scanning raw captures: declared schema, repeated deliveries, validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.sources.tables import distinct_captures


def capture_reject_reason() -> Column:
    """First failed validation rule of a capture row, NULL when it passes.

    Only the envelope is checked here.  Bodies are kept byte for byte, empty and
    invalid ones included; they are labelled later by the response status.
    """
    return (
        F.when(~F.col("kind").isin(*schemas.CAPTURE_KINDS) | F.col("kind").isNull(), F.lit("unknown_kind"))
        .when(F.col("url").isNull(), F.lit("missing_url"))
        .when(F.col("captured_at").isNull(), F.lit("missing_captured_at"))
        .when(
            F.col("chart_range").isNotNull() & ~F.col("chart_range").between(0, 3),
            F.lit("bad_chart_range"),
        )
    )


def split_captures(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) over distinct capture_id.

    Copies of a capture are equal, so they all fall on one side, and rows are
    told apart before copies are removed: finding the few rejected ones does not
    shuffle the bodies of all others.
    """
    labelled = captures.withColumn("reject_reason", capture_reject_reason())
    accepted = distinct_captures(labelled.where(F.col("reject_reason").isNull()).drop("reject_reason"))
    quarantined = distinct_captures(labelled.where(F.col("reject_reason").isNotNull()))
    return accepted, quarantined
