"""Column roles of a reading table.

Every operator in the library takes column names as arguments; a ``ReadingSpec``
bundles the names one data set uses so that the layer builders can pass them
along.  The default spec describes the flower readings (four measures in cm, an
integer species code and its decoded name).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# The four measures, in the order every output lists them.
MEASURES = ("sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm")

# Species code to name: the decoding used by every layer.
SPECIES_BY_CODE = ((0, "setosa"), (1, "versicolor"), (2, "virginica"))

# Lineage values written by the layers.
SOURCE_VERSION = "1.0"
TRANSFORMATION_VERSION = "1.0.0"
AGGREGATION_VERSION = "1.0.0"
FEATURE_VERSION = "1.0.0"
QUALITY_SCORE = 1.0

# A fixed run time, used where a job needs a repeatable `at`.
DEFAULT_RUN_AT = datetime(2027, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class ReadingSpec:
    """Names of the columns that play each role in a reading table."""

    measures: tuple[str, ...] = MEASURES
    code: str = "target"
    label: str = "species"
    row_id: str = "reading_id"
    mapping: tuple[tuple[int, str], ...] = SPECIES_BY_CODE
    # (output, left, right) for the area products m1*m2 and m3*m4.
    products: tuple[tuple[str, str, str], ...] = (
        ("sepal_area_cm2", MEASURES[0], MEASURES[1]),
        ("petal_area_cm2", MEASURES[2], MEASURES[3]),
    )
    # (output, numerator, denominator) for the ratios m1/m3 and m2/m4.
    ratios: tuple[tuple[str, str, str], ...] = (
        ("sepal_petal_length_ratio", MEASURES[0], MEASURES[2]),
        ("sepal_petal_width_ratio", MEASURES[1], MEASURES[3]),
    )
    # (output, left, right) for the rounded interaction terms m1*m3 and m2*m4.
    interactions: tuple[tuple[str, str, str], ...] = (
        ("sepal_length_x_petal_length", MEASURES[0], MEASURES[2]),
        ("sepal_width_x_petal_width", MEASURES[1], MEASURES[3]),
    )
    total_name: str = "total_area_cm2"
    z_suffix: str = "_standardized"
    percentile_names: tuple[str, ...] = (
        "sepal_length_percentile",
        "sepal_width_percentile",
        "petal_length_percentile",
        "petal_width_percentile",
    )
    source_version: str = SOURCE_VERSION
    transformation_version: str = TRANSFORMATION_VERSION
    aggregation_version: str = AGGREGATION_VERSION
    feature_version: str = FEATURE_VERSION
    table_names: dict = field(
        default_factory=lambda: {
            "bronze": "bronze_readings",
            "silver": "silver_readings",
            "summary": "gold_species_summary",
            "features": "gold_reading_features",
        }
    )

    @property
    def dedup_key(self) -> list[str]:
        return [*self.measures, self.label]

    @property
    def species(self) -> list[str]:
        return [name for _, name in self.mapping]

    def z_name(self, measure: str) -> str:
        return f"{measure}{self.z_suffix}"

    @property
    def z_names(self) -> list[str]:
        return [self.z_name(m) for m in self.measures]

    @property
    def product_names(self) -> list[str]:
        return [p[0] for p in self.products]

    @property
    def ratio_names(self) -> list[str]:
        return [r[0] for r in self.ratios]


DEFAULT_SPEC = ReadingSpec()
