"""Tests for the analytical operators, using synthetic facts with known expected results."""

import numpy as np
import pytest

from gustline.operators import maintenance, power_curves, quality, timeseries
from gustline.schema import READING_COLUMNS, REGISTER_COLUMNS
from gustline.toolkit.frames import create_small_df


def make_hourly_facts(spark, hours, turbines=1):
    return spark.range(hours * turbines).selectExpr(
        "id as record_sid",
        f"id % {turbines} as turbine_id",
        f"id div {turbines} as hour_no",
        "string(timestamp_ntz'2024-01-01' + hour_no * interval 1 hour) as timestamp",
        "replace(left(timestamp, 10), '-') as date_key",
    )


def test_zero_output_in_low_wind_is_not_downtime(spark):
    facts = make_hourly_facts(spark, 24).selectExpr(
        "*",
        "if(hour_no < 4, 1D, 9D) as wind_speed",
        "if(hour_no < 9, 0D, 800D) as power_output",
    )
    (day,) = maintenance.downtime_losses(
        facts, create_small_df(spark, REGISTER_COLUMNS, [])
    ).collect()
    assert (day.windy_hours, day.down_hours, day.lost_kwh, day.availability) == (
        20,
        5,
        4000,
        0.75,
    )


def test_full_day_outage_loss_uses_turbine_type_with_fleet_fallback(spark):
    facts = make_hourly_facts(spark, 24, turbines=4).selectExpr(
        "*",
        "12D as wind_speed",
        "array(2000D, 1000D, 0D, 0D)[turbine_id] as power_output",
    )
    register_rows = [
        (0, None, "Acme", "2 MW"),
        (1, None, "Acme", "1 MW"),
        (2, None, "acme ", "2000kW"),
    ]
    days = maintenance.downtime_losses(
        facts, create_small_df(spark, REGISTER_COLUMNS, register_rows)
    ).collect()
    losses = {
        day.turbine_id: (day.down_hours, day.lost_kwh, day.availability) for day in days
    }
    assert losses == {
        0: (0, 0, 1),
        1: (0, 0, 1),
        2: (24, 48_000, 0),
        3: (24, 36_000, 0),
    }


def test_expand_copies_restores_duplicates_across_chunks(spark):
    rows = [("t", copies, None, 1.0, 1.0, copies) for copies in (1, 4, 5, 12)]
    counts_df = create_small_df(spark, READING_COLUMNS | {"copies": "bigint"}, rows)
    sizes = quality.expand_copies(counts_df, per_task=4).groupBy("turbine_id").count()
    assert dict(sizes.collect()) == {1: 1, 4: 4, 5: 5, 12: 12}


def test_vane_misalignment_is_detected_across_360_degree_wraparound(spark):
    facts = make_hourly_facts(spark, 96, turbines=4).selectExpr(
        "*", "pmod(320D + hour_no + if(turbine_id = 0, 12, 0), 360) as wind_direction"
    )
    register = create_small_df(
        spark, REGISTER_COLUMNS, [(n, "Moor", None, None) for n in range(4)]
    )
    offsets = {
        row.turbine_id: row
        for row in maintenance.vane_offsets(facts, register).collect()
    }
    assert offsets[0][2:] == pytest.approx((4, 12, 1))
    assert offsets[1].offset_degrees == pytest.approx(-4, abs=0.05)


def test_interpolates_six_hour_gaps_but_not_seven_hour_gaps(spark):
    readings = make_hourly_facts(spark, 3000, turbines=2).selectExpr(
        "*",
        "1D as wind_speed",
        "1D as wind_direction",
        "double(hour_no) as power_output",
    )
    resampled = timeseries.hourly_power(
        readings.where("hour_no % (7 + turbine_id) = 0")
    ).toPandas()
    power_by_turbine = (
        resampled.sort_values("hour_start").groupby("turbine_id").power_output
    )
    np.testing.assert_allclose(power_by_turbine.get_group(0), range(2997))
    np.testing.assert_allclose(power_by_turbine.get_group(1), range(0, 3000, 8))


def test_iqr_trimming_is_exact_for_largest_single_task_bin(spark):
    facts = spark.range(1, 100_001).selectExpr(
        "1L as turbine_id", "5D as wind_speed", "1e7 / pow(id, 2) as power_output"
    )
    values = facts.toPandas().power_output.to_numpy()
    passes = 0
    while True:
        q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
        is_inlier = (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
        if is_inlier.all():
            break
        values, passes = values[is_inlier], passes + 1

    (trimmed,) = power_curves.normal_curve(facts).collect()
    assert trimmed[3:] == pytest.approx(
        (len(values), passes, values.min(), values.max(), values.mean())
    )
