"""Business rule settings, persisted in the warehouse so that later jobs apply the same rules."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

from tallyhouse.functions.labels import CATEGORY_RULES, SEGMENTS, CategoryRule, Segments
from tallyhouse.operators import marts, rfm
from tallyhouse.sources import files
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Settings:
    """Configuration for line categories, customer scoring and segmentation, and revenue moving averages."""

    category_rules: Sequence[CategoryRule] = CATEGORY_RULES
    segments: Segments = field(default_factory=lambda: SEGMENTS)
    conventional_scores: bool = False
    moving_averages: Sequence[int] = marts.MOVING_AVERAGE_WINDOWS

    @classmethod
    def of(cls, warehouse: Warehouse) -> Settings:
        """Load the settings saved by the warehouse's last full refresh, falling back to the defaults."""
        stored = json.loads(
            files.read_text(warehouse.spark, _settings_path(warehouse)) or "{}"
        )
        rules = tuple(
            CategoryRule(*rule) for rule in stored.pop("category_rules", CATEGORY_RULES)
        )
        return cls(rules, **stored)

    def save(self, warehouse: Warehouse) -> None:
        files.write_text(warehouse.spark, _settings_path(warehouse), self.as_json())

    def as_json(self) -> str:
        return json.dumps(asdict(self))

    def segmented(self, metrics: DataFrame) -> DataFrame:
        """Score and segment the valid customers in ``metrics`` using these settings."""
        return rfm.with_segment(
            rfm.rfm_scores(metrics, self.conventional_scores), self.segments
        )


def _settings_path(warehouse: Warehouse) -> str:
    return f"{warehouse.location}/_settings.json"
