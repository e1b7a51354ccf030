"""Reconciliation checks that a job's outputs contain every input row exactly once.

Input rows are counted with an ``Observation``, which needs no extra pass over the data. Each count is paired with a
checksum of the ingest sequence numbers, so that a dropped row and a duplicated row do not cancel out.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rubric_spark.operators.columns import named, require_columns

# Keep checksums below 2**53 so that any JSON parser can read them from a report without losing precision.
_CHECKSUM_MODULUS = 2**53


class ReconciliationError(ValueError):
    """Raised when the output rows do not match the input rows."""


@dataclass(frozen=True)
class ControlTotals:
    """A row count and checksum. Totals can be summed in any order."""

    rows: int = 0
    checksum: int = 0

    @classmethod
    def of(cls, df: DataFrame, order: str = "ingest_seq") -> ControlTotals:
        """Compute control totals in a separate pass over the ``order`` column."""
        return _parse_control_totals(df.agg(*_build_control_aggregates(order)).first())

    def __add__(self, other: ControlTotals) -> ControlTotals:
        return ControlTotals(
            self.rows + other.rows, (self.checksum + other.checksum) % _CHECKSUM_MODULUS
        )


class ControlTotalsObserver:
    """Collects control totals for :attr:`rows` during the first action that reads it in full."""

    def __init__(self, source: DataFrame, order: str = "ingest_seq") -> None:
        require_columns(source, order)
        self._source = source
        self._order = order
        self._observation = Observation()
        self.rows = source.observe(self._observation, *_build_control_aggregates(order))

    def reconcile(self, output_totals: Mapping[str, ControlTotals]) -> ControlTotals:
        """Return the input totals, raising unless ``output_totals`` sum to them. Call after the action completes.

        Tasks retried after an executor loss are observed twice, and Spark drops the observation for an empty input.
        A mismatch is therefore confirmed by recounting the source before raising.
        """
        total = sum(output_totals.values(), ControlTotals())
        if total.rows and total == _parse_control_totals(self._observation.get):
            return total
        input_totals = ControlTotals.of(self._source, self._order)
        require_matching_totals(input_totals, output_totals)
        return input_totals


def compute_control_totals_by(
    df: DataFrame, group_col: str, order: str = "ingest_seq"
) -> dict[str, ControlTotals]:
    """Compute control totals for each value of the low-cardinality ``group_col``, sorted by value."""
    return {
        row[group_col]: _parse_control_totals(row)
        for row in sorted(
            df.groupBy(group_col).agg(*_build_control_aggregates(order)).collect()
        )
    }


def require_matching_totals(
    input_totals: ControlTotals, output_totals: Mapping[str, ControlTotals]
) -> None:
    """Raise :class:`ReconciliationError` unless the output totals sum to the input totals."""
    total = sum(output_totals.values(), ControlTotals())
    if total != input_totals:
        breakdown = ", ".join(
            f"{name}: {subtotal.rows}" for name, subtotal in output_totals.items()
        )
        mismatch = (
            f"{total.rows} are stored"
            if total.rows != input_totals.rows
            else "other rows are stored"
        )
        raise ReconciliationError(
            f"{input_totals.rows} rows were read, but {mismatch} ({breakdown})"
        )


def _build_control_aggregates(order: str) -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.sum(F.xxhash64(named(order)).cast("decimal(28,0)")).alias("checksum"),
    ]


def _parse_control_totals(metrics: Mapping) -> ControlTotals:
    return ControlTotals(
        metrics["rows"], int(metrics["checksum"] or 0) % _CHECKSUM_MODULUS
    )
