import pytest

from ratelens.plans import streams as S
from tests.oracle import assert_same

CASES = [
    (S.watch_event_dedup, S.WATCH_EVENT_DEDUP_SQL),
    (S.watch_status_current, S.WATCH_STATUS_CURRENT_SQL),
    (S.watch_status_daily_counts, S.WATCH_STATUS_DAILY_COUNTS_SQL),
    (S.rating_stream_title_means, S.RATING_STREAM_TITLE_MEANS_SQL),
    (S.late_rating_quarantine, S.LATE_RATING_QUARANTINE_SQL),
    (S.rating_lines_stream_ingest, S.RATING_LINES_STREAM_INGEST_SQL),
    (S.weekly_popular_titles_stream, S.WEEKLY_POPULAR_TITLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_jobs_match_batch_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)
