"""Rolling date windows for aggregating over the data that each daily run would read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.functions.days import DAY_COLUMN, DAYS_BACK, day_to_date, date_to_day


def explode_rolling_windows(df: DataFrame, days_back: int = DAYS_BACK) -> DataFrame:
    """Repeat each row for every window that contains its day, adding the window's ``end_day``.

    A window covers a calendar day and the ``days_back`` days before it. Rows with an invalid date
    are dropped.
    """
    dated = df.withColumn("_date", day_to_date(F.col(DAY_COLUMN))).filter(
        "_date IS NOT NULL"
    )
    exploded = dated.withColumn("_ahead", F.explode(F.lit(list(range(days_back + 1)))))
    end_day = date_to_day(F.date_add("_date", "_ahead"))
    return exploded.select(*df.columns, end_day.alias("end_day"))
