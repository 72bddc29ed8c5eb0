from datetime import date

import pandas as pd
import pytest
from shelfcast.operators.features import OFFLINE, feature_table
from shelfcast.plans import feature_jobs
from shelfcast.schema import SALES_SCHEMA
from shelfcast.sources.tables import read_daily_frame, read_stream
from tests.support import column, day, make_sale, sales


def session_with_timezone(spark, timezone: str):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", timezone)
    return session


def test_missing_source_column_raises_and_preserves_existing_table(spark, tmp_path):
    sales_df = sales(spark, [make_sale(day_index, 1.0) for day_index in range(30)])
    table_path = str(tmp_path / "features")
    sales_df.write.parquet(str(tmp_path / "good"))
    sales_df.withColumnRenamed("units_sold", "quantity").write.parquet(
        str(tmp_path / "renamed")
    )
    feature_jobs.build_features(spark, str(tmp_path / "good"), day(30), table_path)
    with pytest.raises(ValueError, match="lacks the columns units_sold"):
        feature_jobs.build_features(
            spark, str(tmp_path / "renamed"), day(30), table_path
        )
    with pytest.raises(ValueError, match="lacks the columns units_sold"):
        read_stream(spark, str(tmp_path / "renamed"), SALES_SCHEMA)
    assert spark.read.parquet(table_path).count() == 2


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Pacific/Kiritimati"])
@pytest.mark.parametrize(
    ("unit", "stored_zone"), [("ns", None), ("ns", "UTC"), ("us", None), ("us", "UTC")]
)
def test_timestamp_to_date_is_independent_of_session_timezone(
    spark, tmp_path, zone, unit, stored_zone
):
    timestamps = pd.DatetimeIndex(
        ["1969-12-31 12:00", "2025-01-02 00:00", "2025-01-03 23:59"], tz=stored_zone
    )
    pd.DataFrame({"ds": timestamps.as_unit(unit)}).to_parquet(
        tmp_path / "frame.parquet"
    )
    daily_df = read_daily_frame(
        session_with_timezone(spark, zone), str(tmp_path / "frame.parquet")
    )
    assert column(daily_df, "ds") == [
        date(1969, 12, 31),
        date(2025, 1, 2),
        date(2025, 1, 3),
    ]
