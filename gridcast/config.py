"""Names, defaults and fixed values shared by every job.

The telemetry model is one wide row per gateway message: weather, PV and a
group of four signals for each charger. Charger ids are discovered from the
column names, so a site layout with other chargers needs no code change.
"""

from __future__ import annotations

import re

# The 15-minute grid every interval, feature and decision is built on.
INTERVAL_MINUTES = 15
INTERVAL_MICROS = INTERVAL_MINUTES * 60 * 1_000_000

# Charger ids present in the standard raw telemetry layout.
DEFAULT_CHARGER_IDS = (1, 2, 3, 4, 10, 12)

# Signal suffixes of a charger column group `charger_<id>_<signal>`.
CHARGER_SIGNALS = ("power", "connected", "energy", "charging")
CHARGER_COLUMN = re.compile(r"^charger_(\d+)_(power|connected|energy|charging)$")

# Weather columns, then PV: the five site-level signals of a raw row.
WEATHER_COLUMNS = ("solar_radiation", "temperature", "humidity", "wind_speed")
PV_COLUMN = "pv_w"
SITE_SIGNALS = WEATHER_COLUMNS + (PV_COLUMN,)

DEMAND_COLUMN = "total_ev_power_demand"
CONNECTED_COLUMN = "total_evs_connected"

# The seven columns of the 15-minute interval table, in order.
INTERVAL_SIGNALS = SITE_SIGNALS + (DEMAND_COLUMN, CONNECTED_COLUMN)

TIME_FEATURES = ("hour_sin", "hour_cos", "day_of_week_sin", "day_of_week_cos")
LAGS = (1, 2, 4)
LAG_FEATURES = tuple(
    f"{prefix}_lag_{k}" for prefix in ("pv", "ev_demand", "connected") for k in LAGS
)
ROLLING_FEATURES = ("pv_roll_mean_1h", "ev_roll_mean_1h")
ROLLING_ROWS = 4

# The 11 "base" features (current signals and time encodings) and all 22.
BASE_FEATURES = INTERVAL_SIGNALS + TIME_FEATURES
ALL_FEATURES = BASE_FEATURES + LAG_FEATURES + ROLLING_FEATURES

TARGET_PV = "target_pv_next_15m"
TARGET_EV = "target_ev_next_15m"
TARGETS = {"pv": TARGET_PV, "ev": TARGET_EV}

TRAIN_FRACTION = 0.8
VALIDATION_FRACTION = 0.1
SEQUENCE_LENGTH = 8

# Seeds of the repeated boosted-tree fits; 42 is the run used wherever a single
# fitted model is needed (saved models, event logs, replay).
SEEDS = (42, 43, 44, 45, 46)
REFERENCE_SEED = 42

# Grid import limits in watts: the default decision limit, the strict limit,
# and the sensitivity sweep.
DEFAULT_GRID_LIMIT_W = 5000.0
STRICT_GRID_LIMIT_W = 1000.0
SWEEP_GRID_LIMITS_W = (
    1000.0, 2000.0, 3000.0, 4000.0, 5000.0, 6000.0, 7000.0, 8000.0, 10000.0, 12000.0,
)

# Boosted-tree settings: squared error, 250 trees of depth 5, learning rate
# 0.05, row and feature sampling 0.9, 256 histogram bins.
GBT_PARAMS = {
    "n_trees": 250,
    "max_depth": 5,
    "learning_rate": 0.05,
    "subsample": 0.9,
    "colsample": 0.9,
    "max_bins": 256,
}

RIDGE_ALPHA = 1.0

# Moving-block bootstrap defaults: block of one day of intervals.
BOOTSTRAP_BLOCK = 96
BOOTSTRAP_RESAMPLES = 10_000
BOOTSTRAP_CONFIDENCE = 0.95

HOUR_BUCKET_HOURS = 6
REPRESENTATIVE_WINDOW_DAYS = 14
INCIDENT_WINDOW_INTERVALS = 24


def charger_columns(charger_ids, signals=CHARGER_SIGNALS) -> list[str]:
    """Column names of the given chargers, grouped by charger in id order."""
    return [f"charger_{cid}_{sig}" for cid in charger_ids for sig in signals]


def discover_charger_ids(columns) -> list[int]:
    """Charger ids named by power or connected columns, in numeric order."""
    ids = set()
    for name in columns:
        m = CHARGER_COLUMN.match(name)
        if m and m.group(2) in ("power", "connected"):
            ids.add(int(m.group(1)))
    return sorted(ids)
