"""Thresholds that can be configured per fleet."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from gustline.schema import MEASURES

Ranges = Mapping[str, tuple[float, float]]

# Minimum and maximum plausible value of each measure: m/s, degrees from north and kW.
PLAUSIBLE_RANGES: Ranges = {
    "wind_speed": (0.0, 100.0),
    "wind_direction": (0.0, 360.0),
    "power_output": (0.0, 5000.0),
}


@dataclass(frozen=True)
class Settings:
    """Thresholds that jobs pass to their operators.

    Attributes:
        ranges: Inclusive plausible range of each measure.
        outlier_measures: Measures to filter for outliers during cleaning, in order.
        fence_width: IQR multiplier giving the distance from a quartile to its outlier bound.
        sigmas: Standard deviations from the mean beyond which power is an anomaly.
        low_power_kw: Threshold in kW below which power output is classified as low.
        train_share: Fraction of the facts used to train models.
        seed: Random seed for the train/test split.
        turbine_folders: Whether to partition bronze and silver by turbine. If False, turbines
            share files.
    """

    ranges: Ranges = field(default_factory=lambda: dict(PLAUSIBLE_RANGES))
    outlier_measures: tuple[str, ...] = MEASURES
    fence_width: float = 1.5
    sigmas: float = 2.0
    low_power_kw: float = 100.0
    train_share: float = 0.8
    seed: int = 42
    turbine_folders: bool = True

    def __post_init__(self) -> None:
        if set(self.ranges) != set(MEASURES):
            raise ValueError(f"ranges must cover exactly {MEASURES}")
        if not set(self.outlier_measures) <= set(MEASURES):
            raise ValueError(f"outlier_measures must be among {MEASURES}")
        if not 0 < self.train_share < 1:
            raise ValueError("train_share must lie strictly between 0 and 1")
        if self.fence_width < 0 or self.sigmas <= 0:
            raise ValueError(
                "fence_width must not be negative and sigmas must be positive"
            )


DEFAULTS = Settings()
SHARED_FILES = Settings(turbine_folders=False)
