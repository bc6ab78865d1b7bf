"""Input features for the window autoencoders, derived from the gearbox channels."""

from __future__ import annotations

from gearwatch.functions.clock import day_angle, year_angle
from gearwatch.schema import GAUGES

# Order matters: models expect these features in this order, after the gauge columns.
DERIVED_FEATURES = (
    "temp_diff",
    "vibration_rms",
    "vibration_mag",
    "oil_pressure_delta",
    "particle_count_delta",
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
)
MODEL_FEATURES = (*GAUGES, *DERIVED_FEATURES)


def row_level_feature_exprs() -> list[str]:
    """Return aliased expressions for the derived features that depend only on the current row."""
    sum_of_squares = " + ".join(
        f"vibration_{axis} * vibration_{axis}" for axis in "xyz"
    )
    angles = {"hour": day_angle("ts"), "month": year_angle("ts")}
    return [
        "gearbox_bearing_temp - gearbox_oil_temp AS temp_diff",
        f"sqrt(({sum_of_squares}) / 3) AS vibration_rms",
        f"sqrt({sum_of_squares}) AS vibration_mag",
        *(
            f"{trig_fn}({angle}) AS {time_unit}_{trig_fn}"
            for time_unit, angle in angles.items()
            for trig_fn in ("sin", "cos")
        ),
    ]
