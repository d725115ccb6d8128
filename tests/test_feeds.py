from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import collect_row_counts, utc
from tillhouse.sources.feeds import Feeds


def test_arrival_windows_are_half_open_and_naive_timestamps_are_utc(
    strained_spark, tmp_path
):
    timestamps = [
        datetime(2026, 6, 30, 23, 59, 59, 999_999),
        datetime(2026, 7, 1),
        datetime(2026, 8, 1),
    ]
    pq.write_table(
        pa.table({"Id": [1, 2, 3], "RECEIVED_AT": timestamps}),
        tmp_path / "export.parquet",
    )
    july_df = (
        Feeds(strained_spark, str(tmp_path))
        .received(utc(2026, 7, 1), utc(2026, 8, 1))
        .read("export")
    )
    assert july_df.columns == ["id", "received_at"]
    assert collect_row_counts(july_df) == Counter([(2, utc(2026, 7, 1))])
