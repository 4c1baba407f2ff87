"""Tests for downloading and landing paginated feeds. All portals and URLs are fictitious."""

import io
import json
from datetime import datetime
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from pawledger.jobs import landing
from pawledger.operators.relational import create_local_df
from pawledger.queries.definitions import with_dependency_ctes, build_definition_sql
from pawledger.sources import portal
from pawledger.sources.portal import Paging
from pawledger.sources.tables import read_table
from tests.support import assert_matches_sql, rows, inject_failure_before_commit, table


def make_responses(spark, *pages):
    """Build responses with page size 5 from (portal_id, offset, content[, feed]) tuples; feed defaults to intakes."""
    responses = [
        {
            "response_id": response_id,
            "portal_id": portal_id,
            "feed": feed[0] if feed else "intakes",
            "page_offset": offset,
            "page_limit": 5,
            "fetched_at": datetime(2026, 1, 1),
            "http_status": 200,
            "body": content if isinstance(content, str) else json.dumps(content),
        }
        for response_id, (portal_id, offset, content, *feed) in enumerate(pages)
    ]
    return table(spark, "feed_pages", responses)


def pets(count):
    return [{"name": "Pip"}] * count


@pytest.mark.parametrize(("cap", "landed"), [(1, 5), (5, 5), (6, 10), (0, 12)])
def test_record_cap_keeps_whole_pages(spark, store, cap, landed):
    pages_df = make_responses(spark, (1, 0, pets(5)), (1, 5, pets(5)), (1, 10, pets(2)))
    assert landing.land_feeds(store, pages_df, cap)["intakes"].count() == landed


def test_lands_all_json_keys_and_isolates_failed_feeds(spark, store):
    body = '[{"name":"a","name":"","ward":{"pens": [1]}},{"Name":"NULL","feed":2.5,"name":null}]'
    landed_dfs = landing.land_feeds(
        store,
        make_responses(spark, (1, 0, body), (2, 0, "oops"), (3, 0, [{"lost": 1}] * 5)),
    )
    assert landed_dfs["intakes"].columns[3:] == ["name", "Name_2", "feed_2", "ward"]
    assert rows(landed_dfs["intakes"]) == [
        (1, "intakes", 0, "", None, None, '{"pens":[1]}'),
        (1, "intakes", 1, None, "NULL", "2.5", None),
    ]
    report = rows(
        store.read(landing.LANDING_REPORT), "portal_id", "state", "next_offset"
    )
    assert report == [(1, "complete", 2), (2, "failed", 0), (3, "missing", 5)]


def test_creates_column_for_every_key_in_wide_record(spark, store):
    wide_record = {f"key{n:03d}": str(n) for n in range(520)}
    (record,) = landing.land_feeds(store, make_responses(spark, (1, 0, [wide_record])))[
        "intakes"
    ].collect()
    assert record.asDict() == {
        "portal_id": 1,
        "feed": "intakes",
        "record_offset": 0,
        **wide_record,
    }


def test_preserves_json_number_literals_verbatim(spark, store):
    json_literals = [
        "12345678.5",
        "12345678901234567890.123",
        "1e400",
        "-0",
        "0.10",
        "-7",
        '{"kg":[1.50,"2.0",3E+2]}',
    ]
    string_values = ['say \\"1.5\\" \\\\', "2.50"]
    values = [*json_literals, *(f'"{text}"' for text in string_values)]
    body = "[" + ",".join(f'{{"name": {value} }}' for value in values) + "]"
    landed_df = landing.land_feeds(
        store, make_responses(spark, (1, 0, body), (1, len(values), []))
    )["intakes"]
    assert [row.name for row in landed_df.orderBy("record_offset").collect()] == [
        *json_literals,
        'say "1.5" \\',
        "2.50",
    ]


def test_rejects_body_that_is_not_a_single_array_of_objects(spark, store):
    # Synthetic malformed response bodies.
    bodies = [
        '[{"name":"x"}],[]] <html>junk',
        '[{"name":"x"}],[]',
        "[{}] x",
        "[{}][]",
        '[{"a":01.5}]',
        "[{1.5:2}]",
    ]
    landing.land_feeds(
        store,
        make_responses(
            spark, *((portal_id, 0, body) for portal_id, body in enumerate(bodies))
        ),
    )
    assert rows(store.read(landing.LANDING_REPORT), "state") == [("failed",)] * len(
        bodies
    )


def test_landing_handles_any_number_and_length_of_feed_names(spark, store):
    feed_names = ["A" * 300, "../Lost", "", *(f"feed{n}" for n in range(201))]
    pages = [
        (1, 0, pets(2)),
        (2, 0, "oops", "B" * 70),
        *((1, 0, pets(1), name) for name in feed_names),
    ]
    landed_dfs = landing.land_feeds(store, make_responses(spark, *pages))
    assert landed_dfs["intakes"].count() == 2
    assert sorted(rows(landed_dfs[landing.OTHER_FEEDS], "feed", "name")) == [
        (name, "Pip") for name in sorted(feed_names)
    ]
    assert len(
        list(Path(store.folder(landing.OTHER_FEEDS)).glob("feed_name=*"))
    ) == len(feed_names)


def test_landing_overwrites_previous_run(spark, store):
    landing.land_feeds(
        store, make_responses(spark, (1, 0, pets(2)), (1, 0, pets(1), "../Lost"))
    )
    landing.land_feeds(store, make_responses(spark, (1, 0, pets(1), "outcomes")))
    row_counts = {
        name: store.read(name).count()
        for name in store.tables()
        if name.endswith("_raw")
    }
    assert row_counts == {"intakes_raw": 0, "outcomes_raw": 1, landing.OTHER_FEEDS: 0}


@pytest.mark.parametrize(
    "stop_at", [landing.LANDED_PAGES, landing.UNFINISHED_PAGES, landing.PROGRESS]
)
def test_resume_landing_stores_each_page_exactly_once(spark, store, odd_dir, stop_at):
    pages_df = read_table(spark, odd_dir, "feed_pages")
    landing.resume_landing(store, pages_df.filter("page_offset < 10"))
    with inject_failure_before_commit(stop_at):
        landing.resume_landing(store, pages_df)
    progress_df = landing.resume_landing(store, pages_df)

    assert_matches_sql(
        progress_df.drop("last_offset"),
        odd_dir,
        build_definition_sql("landing_progress"),
    )
    for name, is_complete in (
        (landing.LANDED_PAGES, "true"),
        (landing.UNFINISHED_PAGES, "false"),
    ):
        expected_sql = f"""-- uses: walked_pages, landing_progress
            SELECT response_id, body FROM walked_pages JOIN landing_progress USING (portal_id, feed)
            WHERE accepted AND (state = 'complete') = {is_complete}"""
        assert_matches_sql(
            store.read(name).select("response_id", "body"),
            odd_dir,
            with_dependency_ctes(expected_sql),
        )


def test_resume_landing_requires_only_new_pages(spark, store):
    initial_progress_df = landing.resume_landing(
        store, make_responses(spark, (1, 0, pets(5)), (1, 5, "oops"))
    )
    assert rows(initial_progress_df, "state", "pages_accepted", "next_offset") == [
        ("failed", 1, 5)
    ]
    resumed_progress_df = landing.resume_landing(
        store, make_responses(spark, (1, 5, pets(1)))
    )
    assert rows(resumed_progress_df, "state", "pages_accepted", "next_offset") == [
        ("complete", 2, 6)
    ]
    assert (
        landing.land_feeds(store, store.read(landing.LANDED_PAGES))["intakes"].count()
        == 6
    )


def test_retry_with_additional_pages_creates_no_duplicates(spark, store):
    pages = [(1, 0, pets(5)), (1, 5, pets(1))]
    with inject_failure_before_commit(landing.PROGRESS):
        landing.resume_landing(store, make_responses(spark, pages[0]))
    landing.resume_landing(store, make_responses(spark, *pages))
    assert rows(store.read(landing.LANDED_PAGES), "page_offset") == [(0,), (5,)]
    assert store.read(landing.UNFINISHED_PAGES).isEmpty()


def make_endpoints(spark, *sizes):
    endpoints = [
        (size, "intakes", f"https://portal.example/feed?size={size}") for size in sizes
    ]
    return create_local_df(
        spark, endpoints, "portal_id bigint, feed string, url string"
    )


def make_counting_http_stub(fail_at=None):
    def get(url, timeout):
        query = parse_qs(urlsplit(url).query)
        size, offset, limit = (
            int(query[key][0]) for key in ("size", "$offset", "$limit")
        )
        if offset == fail_at or query["$order"] != [":id"] or timeout != 30:
            raise HTTPError(url, 503, "unavailable", None, None)
        return json.dumps(
            [{"name": str(n)} for n in range(size)][offset : offset + limit]
        )

    return get


@pytest.mark.parametrize(("cap", "most"), [(None, 43), (6, 10)])
def test_downloaded_feeds_land_completely_and_in_order(spark, store, cap, most):
    sizes = (0, 10, 12, 43)
    pagination = Paging(page_size=5, pause=0, lanes=3, record_cap=cap)
    pages_df = landing.download_feeds(
        store, make_endpoints(spark, *sizes), pagination, make_counting_http_stub()
    )
    landed_df = landing.land_feeds(store, pages_df, cap)["intakes"]
    expected = {(size, n, str(n)) for size in sizes for n in range(min(size, most))}
    assert sorted(rows(landed_df, "portal_id", "record_offset", "name")) == sorted(
        expected
    )


def test_download_fails_on_http_error(spark, store):
    with pytest.raises(Exception, match="503"):
        landing.download_feeds(
            store,
            make_endpoints(spark, 12),
            Paging(page_size=5, pause=0),
            make_counting_http_stub(fail_at=5),
        )
    assert not store.exists(landing.DOWNLOADED_PAGES)


def test_requests_are_rate_limited(spark):
    pages_df = portal.fetch_pages(
        make_endpoints(spark, 12),
        Paging(page_size=5, lanes=1),
        make_counting_http_stub(),
    )
    fetch_times = sorted(row.fetched_at for row in pages_df.collect())
    assert len(fetch_times) == 3
    assert all(
        (later - earlier).total_seconds() >= 0.2
        for earlier, later in zip(fetch_times, fetch_times[1:])
    )


def test_http_get_passes_timeout_and_decodes_response(monkeypatch):
    monkeypatch.setattr(
        portal,
        "urlopen",
        lambda url, timeout: io.BytesIO(f"{url} {timeout} é".encode("utf-8-sig")),
    )
    assert (
        portal.http_get("https://portal.example", 30) == "https://portal.example 30 é"
    )


def test_http_get_reads_file_url(tmp_path):
    page_file = tmp_path / "page.json"
    page_file.write_text('[{"name": "Zoé"}]', encoding="utf-8-sig")
    assert portal.http_get(page_file.as_uri(), 30) == '[{"name": "Zoé"}]'
