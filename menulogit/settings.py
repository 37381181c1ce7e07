"""Market constants and tuning knobs shared by the operators."""

from __future__ import annotations

from dataclasses import dataclass, field

# Market constants of the studied market: total purchase visits the panel is
# scaled to, the base visit rate, and the minimum gap of a strict ladder rule.
DEFAULT_CALIB_GC = 2300514.0
DEFAULT_BASE_GC = 0.622384178
LADDER_MIN_UNIT = 0.05
# Model category that traffic runs leave out by default.
DEFAULT_EXCLUDED_CATEGORIES = (9,)
# Id of the none ("buy nothing") alternative once loaded; 0 on disk.
NONE_ITEM_ID = -99
# Step schedules a pricing policy can name through its `rho` column.
STEP_SCHEDULES = {
    1: [-2, -1, 5, 4, 3, 2, 1],
    2: [5, 4, 3, 2, 1],
    3: [-3, -2, -1, 3, 2, 1],
    4: [3, 2, 1],
}
# The penalty an infeasible candidate pays, in multiples of base revenue.
INFEASIBLE_PENALTY = 10.0


@dataclass(frozen=True)
class MarketSettings:
    """Settings of one scoring run.

    sum_resp_wt: total respondent weight that traffic is divided by; None means
    the sum of basket sizes over distinct respondents of the panel.
    scale: how cross-price effects read a price: linear, norm or log-log.
    untested_prices: what part-worths see of a price outside the tested range: zero (nothing,
    every weight is 0) or clamp (the nearest tested price).
    max_feature_rows: upper bound on rows of one broadcast feature table; more
    scenarios than fit are scored in several batches.
    """

    calib_gc: float = DEFAULT_CALIB_GC
    base_gc: float = DEFAULT_BASE_GC
    sum_resp_wt: float | None = None
    excluded_categories: tuple[int, ...] = field(default=DEFAULT_EXCLUDED_CATEGORIES)
    scale: str = "linear"
    untested_prices: str = "zero"
    max_feature_rows: int = 400_000

    def __post_init__(self):
        if self.scale not in ("linear", "norm", "log-log"):
            raise ValueError(f"unknown scale {self.scale!r}")
        if self.untested_prices not in ("zero", "clamp"):
            raise ValueError(f"unknown treatment of untested prices {self.untested_prices!r}")
