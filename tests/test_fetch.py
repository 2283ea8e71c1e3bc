"""Request grid and executor-side fetch through an injected transport."""

import datetime as dt

from pricemart.schemas import AREAS
from pricemart.sources import fetch


def fake_transport(url: str):
    """Made-up service for the test: area 3904 answers, others fail."""
    if "A7[3904]" in url:
        return 200, '[{"id": "63", "resultados": []}]'
    return 500, "<html>error</html>"


def test_grid_and_fetch(spark):
    t = dt.datetime(2020, 1, 1)
    areas = spark.createDataFrame([(3904, "A", t, t), (1701, "B", t, t), (1701, "B", t, t)], AREAS)
    grid = fetch.request_grid(spark, areas, 202011, 202102)
    assert grid.count() == 8
    url = grid.where("month_id = 202012 and city_id = 3904").first().api_url
    assert url.endswith("/periodos/202012/variaveis/63|69|2265|66?localidades=A7[3904]&classificacao=415[all]")
    landed = fetch.fetch_payloads(grid, fake_transport, parallelism=3).collect()
    assert len(landed) == 8
    assert {(r.city_id, r.http_status) for r in landed} == {(3904, 200), (1701, 500)}
    assert all(r.fetched_at is not None for r in landed)


def test_replay_answers_with_the_latest_landing(spark, data_dir):
    from pricemart.sources.tables import read_table

    feeds = read_table(spark, data_dir, "release_feeds")
    areas = read_table(spark, data_dir, "areas")
    grid = fetch.request_grid(spark, areas, 202001, 202701)
    got = {(r.month_id, r.city_id): (r.http_status, r.fetched_at) for r in fetch.replay_landings(grid, feeds).collect()}
    assert len(got) == grid.count()
    latest = {}
    for r in feeds.select("api_url", "feed_id", "http_status", "fetched_at").collect():
        if r.api_url not in latest or (r.fetched_at, r.feed_id) > latest[r.api_url][0]:
            latest[r.api_url] = ((r.fetched_at, r.feed_id), r.http_status)
    for r in grid.collect():
        if r.api_url in latest:
            assert got[(r.month_id, r.city_id)] == (latest[r.api_url][1], latest[r.api_url][0][0])
        else:
            assert got[(r.month_id, r.city_id)] == (404, None)


def flaky_transport(folder: str):
    """Made-up service for the test: every URL fails twice and area 9 always; each call leaves a file."""

    def get(url: str):
        import pathlib
        import uuid

        calls = pathlib.Path(folder) / url
        calls.mkdir(exist_ok=True)
        (calls / uuid.uuid4().hex).touch()
        return (200, f"[{url}]") if len(list(calls.iterdir())) > 2 and not url.startswith("9-") else (503, None)

    return get


def test_stream_retries_and_goes_on_after_a_stop(spark, scratch, tmp_path):
    from pricemart.streaming.fetching import FetchStream

    def requests(months):
        rows = [(m, c, f"{c}-{m}") for m in months for c in (1, 2, 9)]
        return spark.createDataFrame(rows, "month_id int, city_id bigint, api_url string")

    class Stopped(FetchStream):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped after landing, before the checkpoint knew")

    options = {"retries": 3, "pause": 0, "parallelism": 2}
    job = Stopped(spark, scratch, flaky_transport(str(tmp_path)), **options)
    job.add_requests(requests(range(202001, 202007)).coalesce(1), per_file=4)
    try:
        job.run(files_per_batch=1)
        raise AssertionError("the first run must stop")
    except Exception as stop:
        assert "stopped after landing" in str(stop)
    job = FetchStream(spark, scratch, flaky_transport(str(tmp_path)), **options)
    job.run(files_per_batch=1)
    job.add_requests(requests([202007]))
    job.run()
    job.run()
    landed = job.landings().collect()
    assert sorted((r.month_id, r.city_id) for r in landed) == [(m, c) for m in range(202001, 202008) for c in (1, 2, 9)]
    assert all((r.http_status, r.body) == ((503, None) if r.city_id == 9 else (200, f"[{r.api_url}]")) for r in landed)
    assert {r.attempts for r in landed if r.city_id == 9} == {4}
    assert {(r.city_id, r.attempts) for r in job.unanswered().collect()} == {(9, 4)}


def test_requests_keep_to_the_rate(spark):
    grid = spark.createDataFrame([(202001, c, str(c)) for c in range(12)], "month_id int, city_id bigint, api_url string")
    landed = fetch.fetch_payloads(grid, lambda url: (200, url), parallelism=2, rate=20).collect()
    times = sorted(r.fetched_at for r in landed)
    assert len(landed) == 12 and (times[-1] - times[0]).total_seconds() > 0.3
