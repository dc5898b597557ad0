"""Column roles of a labelled table.

The library never hard-codes column names in its operators: a ``TableSpec`` names the
row key, the label, the after-the-fact (leakage) columns, the raw time columns and the
sentinel repair. ``TRIPS`` is the spec of the public-transport trip export.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    key: str = "trip_id"
    label: str = "delayed"
    # Columns known only after the outcome: they would leak the label.
    leakage: tuple[str, ...] = ("actual_departure_delay_min", "actual_arrival_delay_min")
    # Raw date and clock strings: dropped, nothing is derived from them.
    raw_time: tuple[str, ...] = ("date", "time", "scheduled_departure", "scheduled_arrival")
    # Sentinel repair: where `sentinel_column`, stripped and lower-cased, equals
    # `sentinel_value`, the `repaired_column` is set to `repaired_to`.
    sentinel_column: str = "event_type"
    sentinel_value: str = "none"
    repaired_column: str = "event_attendance_est"
    repaired_to: int = 0
    # Fill value of missing categorical values.
    unknown: str = "unknown"
    seed: int = 42
    holdout_share: float = 0.2
    folds: int = 3
    positive: int = 1
    # The sixteen model features of the trip export, in table order.
    features: tuple[str, ...] = field(
        default=(
            "transport_type", "route_id", "origin_station", "destination_station",
            "weather_condition", "temperature_C", "humidity_percent", "wind_speed_kmh",
            "precipitation_mm", "event_type", "event_attendance_est",
            "traffic_congestion_index", "holiday", "peak_hour", "weekday", "season",
        )
    )

    @property
    def dropped(self) -> tuple[str, ...]:
        """Columns that may never become features."""
        return (self.key, self.label) + self.leakage + self.raw_time


TRIPS = TableSpec()

# Metric names, in reporting order.
METRICS = ("accuracy", "balanced_accuracy", "precision", "recall", "f1", "f1_macro", "roc_auc")

# Quality thresholds used when no threshold table is given: f1 0.6 and roc_auc 0.6.
DEFAULT_THRESHOLDS = {"f1": 0.6, "roc_auc": 0.6}
