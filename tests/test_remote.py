"""Tests for file transfers and request delivery. All hosts, contents and tokens are synthetic."""

import hashlib
import io
import json
import sys
import time
from collections import Counter
from contextlib import nullcontext
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from claimlake.catalog import WORKERS
from claimlake.plans.actions.delivery import (
    DELIVERIES,
    action_delivery,
    deliver_requests,
)
from claimlake.plans.estimates import downloads, ingest
from claimlake.plans.platform import media
from claimlake.plans.recovery import scheduler
from claimlake.plans.transfers import inventories, routing
from claimlake.plans.transfers.copying import (
    TRANSFER_LOG,
    attachment_file_transfer,
    transfer_files,
)
from claimlake.plans.transfers.downloaders import (
    LOCAL_RESULT_WORKERS,
    build_download_workers,
)
from claimlake.site import Site
from claimlake.sources.inputs import (
    ESTIMATE_MESSAGES,
    FAILURE_MESSAGES,
    PROJECT_LISTINGS,
    TRANSFER_ATTEMPTS,
)
from claimlake.sources.remote import Response, https_get, send_paced
from claimlake.sources.tables import Table
from claimlake.streaming.microbatch import create_one_time_batch
from claimlake.streaming.workers import drain
from tests.building import (
    START,
    after_start,
    with_clock,
    make_transfer_attempt,
    make_estimate_message,
    make_df,
    write_input_rows,
    received,
    make_api_response,
    run,
)
from tests.comparing import (
    decode_messages,
    collect_rows,
    run_reference_sql,
    to_sorted_tuples,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOST = "https://exports.estimate.example"
TASKS_SCHEMA = "source_domain string, media_id string, trace_id string, url string, blob_path string"


def file_host(task):
    """Return a stub response based on the file name, using the request URL as the body."""
    filename = task["url"].rpartition("/")[2]
    if filename == "slow.pdf":
        raise TimeoutError("no answer for token=abc123")
    status = (
        404
        if filename == "gone.pdf"
        else 403 if filename.startswith("old.pdf") else 200
    )
    content_type = "image/png" if filename == "fake.pdf" else "Application/PDF; v=1"
    return nullcontext(Response(status, content_type, io.BytesIO(task["url"].encode())))


def unreachable(_):
    raise ConnectionError("connection refused")


def status_in_payload(calls: Path, delivery):
    with calls.open("a") as log:
        log.write(delivery["delivery_id"])
    return nullcontext(Response(int(delivery["payload"])))


def hash_media_id(media_id: str) -> str:
    return hashlib.sha256(media_id.encode()).hexdigest()[:16]


def read_stored_files(site: Site) -> dict[str, str]:
    root = Path(site.lake_dir, "files")
    return {
        str(path.relative_to(root)): path.read_text()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_transfer_stores_only_valid_files_and_is_idempotent(site):
    expired_query = "?X-Amz-Date=20240101T000000Z&X-Amz-Expires=60"
    cases = {
        "good": (f"{HOST}/a.pdf", "x/a.pdf", "stored", None),
        "same path": (f"{HOST}/b.pdf", " x/a.pdf", "stored", None),
        "escape": (f"{HOST}/a.pdf", "../a.pdf", "refused", "unsafe_path"),
        "internal": ("https://10.0.0.1/a.pdf", "b", "refused", "private_ip"),
        "program": (f"{HOST}/a.exe", "c", "refused", "extension_not_allowed"),
        "expired": (f"{HOST}/old.pdf{expired_query}", "d", "failed", "link_expired"),
        "still served": (f"{HOST}/a.pdf{expired_query}", "i", "stored", None),
        "no link": (None, "e", "refused", "empty"),
        "no path": (f"{HOST}/a.pdf", None, "refused", "blank_blob_path"),
        "gone": (f"{HOST}/gone.pdf", "f", "failed", "http_404"),
        "fake": (f"{HOST}/fake.pdf", "g", "failed", "mismatch"),
        "slow": (
            f"{HOST}/slow.pdf",
            "h",
            "failed",
            "TimeoutError: no answer for token=[REDACTED]",
        ),
    }
    rows = [
        ("Estimate", name, "t", url, path) for name, (url, path, *_) in cases.items()
    ]
    tasks_df = make_df(site.spark, TASKS_SCHEMA, rows).withColumn(
        "requested_at", F.lit(START)
    )
    with create_one_time_batch(site, "first") as batch:
        transfer_files(tasks_df, batch, file_host)
    transfer_log = site.table(TRANSFER_LOG)
    assert to_sorted_tuples(
        transfer_log.read(), "media_id", "outcome", "reason"
    ) == sorted((name, *case[2:]) for name, case in cases.items())

    with create_one_time_batch(site, "second") as batch:
        transfer_files(tasks_df, batch, unreachable)
    assert (
        to_sorted_tuples(transfer_log.read().filter("media_id = 'good'"), "outcome")
        == [("stored",)] * 2
    )
    assert read_stored_files(site) == {
        "lake/estimate/x/a.pdf": f"{HOST}/a.pdf",
        f"lake/estimate/x/a~{hash_media_id('same path')}.pdf": f"{HOST}/b.pdf",
        "lake/estimate/i": f"{HOST}/a.pdf{expired_query}",
    }


def test_transfers_stay_pending_without_client_and_later_path_collision_gets_suffix(
    site,
):
    write_input_rows(
        site,
        TRANSFER_ATTEMPTS,
        [
            make_transfer_attempt("m"),
            make_transfer_attempt("m"),
            make_transfer_attempt("bad", url="http://x/a"),
        ],
    )
    assert to_sorted_tuples(
        run(site, attachment_file_transfer), "media_id", "outcome", "reason"
    ) == [
        ("bad", "refused", "not_https"),
        ("m", "pending", None),
    ]
    assert not read_stored_files(site)

    write_input_rows(
        site, TRANSFER_ATTEMPTS, [make_transfer_attempt("a", blob_path="inbox/m.pdf")]
    )
    run(site, attachment_file_transfer, client=file_host)
    assert read_stored_files(site) == {
        "lake/estimate/inbox/m.pdf": f"{HOST}/m.pdf",
        f"lake/estimate/inbox/m~{hash_media_id('a')}.pdf": f"{HOST}/a.pdf",
    }


@pytest.mark.parametrize(
    ("target", "error"),
    [
        ("/b.pdf", None),
        ("https://files.platform.example/b.pdf", None),
        ("http://files.platform.example/b.pdf", "forbidden"),
        ("https://files.platform.example@10.0.0.1/b.pdf", "forbidden"),
        ("/a.pdf", "too many"),
    ],
)
def test_redirects_are_followed_to_allowed_hosts_only(monkeypatch, target, error):
    def fake_open(request):
        is_redirect = request.full_url.endswith("a.pdf")
        return nullcontext(
            Response(302, moved_to=target) if is_redirect else Response(200)
        )

    monkeypatch.setattr("claimlake.sources.remote._open", fake_open)
    with pytest.raises(OSError, match=error) if error else nullcontext():
        with https_get({"url": f"{HOST}/a.pdf"}) as response:
            assert response.status == 200


def test_event_attachment_is_stored_on_retry_after_failed_download(site):
    router, inventory_writer, *_ = LOCAL_RESULT_WORKERS
    write_input_rows(
        site,
        ESTIMATE_MESSAGES,
        [make_estimate_message("t", attachments=[f"{HOST}/a.pdf"])],
    )
    failing_downloader = build_download_workers("estimate", unreachable)[0]
    drain(
        with_clock(site, START),
        ingest.INGESTER,
        downloads.ENRICHER,
        failing_downloader,
        router,
    )
    assert not read_stored_files(site)

    write_input_rows(
        site,
        FAILURE_MESSAGES,
        received(site.table(routing.retries_table("estimate")).read()),
    )
    retry_downloader = build_download_workers("estimate", file_host)[1]
    drain(
        with_clock(site, after_start(minutes=5)),
        scheduler.SCHEDULER,
        retry_downloader,
        inventory_writer,
    )
    assert read_stored_files(site) == {
        "lake/estimate/documentsReceived/A1/t/A1_a.pdf": f"{HOST}/a.pdf"
    }
    inventory_df = site.table(inventories.INVENTORY).read()
    assert to_sorted_tuples(inventory_df, "assignment_id", "downloaded_at") == [
        ("A1", after_start(minutes=5))
    ]


def test_expired_platform_url_is_refreshed_for_retry(site):
    expired_url, refreshed_url = (
        f"https://media.platform.example/9.jpg?systemDate=0&expires={ttl_ms}"
        for ttl_ms in (1, 10**13)
    )
    listing = json.dumps({"mediaID": 9, "fullDownloadLink": refreshed_url})
    write_input_rows(
        site,
        PROJECT_LISTINGS,
        [make_api_response(project_id="7", listing_kind="media", body=listing)],
    )
    base_schema = (
        "trace_id string, project_id string, media_id string, download_url string"
    )
    task_df = make_df(
        site.spark,
        f"{base_schema}, blob_path string",
        [("t", "7", "9", expired_url, "7/9.jpg")],
    )
    with create_one_time_batch(site, "planner") as batch:
        media.DOWNLOAD_TASKS.publish(batch, task_df)
    drain(
        site,
        build_download_workers("platform", unreachable)[0],
        WORKERS["own-platform-download-router"],
    )
    (retry,) = decode_messages(site.table(routing.retries_table("platform")).read())
    assert (
        retry["body"]["download_url"],
        retry["body"]["metadata"]["original_url"],
    ) == (refreshed_url, expired_url)


def test_deliveries_are_retried_when_due_and_never_sent_after_success(site, tmp_path):
    requests_df = make_df(
        site.spark,
        "delivery_id string, payload string",
        [("a", "202"), ("b", "503"), ("c", "400")],
    )

    def deliver_at(seconds: int, client) -> list[tuple]:
        site_with_clock = with_clock(site, after_start(seconds=seconds))
        return to_sorted_tuples(
            deliver_requests(site_with_clock, requests_df, client, per_second=1000),
            "delivery_id",
            "outcome",
            "attempts",
            "retry_at",
        )

    terminal_outcomes = [("a", "delivered", 1, None), ("c", "dlq_permanent", 1, None)]
    initial_outcomes = sorted(
        [*terminal_outcomes, ("b", "retry", 1, after_start(seconds=300))]
    )
    assert (
        deliver_at(0, partial(status_in_payload, tmp_path / "calls"))
        == initial_outcomes
    )
    assert sorted((tmp_path / "calls").read_text()) == ["a", "b", "c"]
    assert deliver_at(299, unreachable) == initial_outcomes
    assert deliver_at(300, unreachable) == sorted(
        [*terminal_outcomes, ("b", "retry", 2, after_start(seconds=900))]
    )


def test_rerun_after_crash_resends_only_uncommitted_chunk(site, tmp_path, monkeypatch):
    delivery_ids = "abcdefghijkl"
    requests_df = make_df(
        site.spark,
        "delivery_id string, payload string",
        [(delivery_id, "202") for delivery_id in delivery_ids],
    )
    client = partial(status_in_payload, tmp_path / "calls")
    original_write = Table.write
    monkeypatch.setattr("claimlake.plans.actions.delivery.INSTALMENT_SECONDS", 0.004)

    def crash_on_second_write(table, df):
        if table.exists():
            raise KeyboardInterrupt
        original_write(table, df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "write", crash_on_second_write)
        deliver_requests(site, requests_df, client, per_second=1000)
    committed = to_sorted_tuples(site.table(DELIVERIES).read(), "delivery_id")
    assert deliver_requests(site, requests_df, client, per_second=1000).count() == len(
        delivery_ids
    )
    calls = Counter((tmp_path / "calls").read_text())
    assert (
        committed
        and all(calls[delivery_id] == 1 for (delivery_id,) in committed)
        and max(calls.values()) == 2
    )


def test_triggered_requests_stay_pending_until_client_sends_them(
    spark, small_dir, settings
):
    def count_reference_rows(
        query_name: str, column: str, value: str | None = None
    ) -> int:
        values = [row[column] for row in run_reference_sql(small_dir, query_name)]
        return values.count(value) if value else len(values) - values.count(None)

    expected_counts = Counter(
        webhook=count_reference_rows(
            "status_trigger_actions", "action_type", "http_webhook"
        ),
        email=count_reference_rows(
            "prioritized_rule_actions", "action_type", "send_email"
        ),
        task_request=count_reference_rows("follow_up_task_requests", "request"),
        vendor_submission=count_reference_rows("cabinet_vendor_export", "claim_number"),
    )
    site = Site(spark, str(small_dir), settings)
    for client, outcome in (
        (None, "pending"),
        (lambda _: nullcontext(Response(202)), "delivered"),
    ):
        rows = collect_rows(run(site, action_delivery, client=client, per_second=1000))
        assert Counter(row["channel"] for row in rows) == expected_counts
        assert {row["outcome"] for row in rows} == {outcome}


def test_requests_are_rate_limited_across_batches():
    request_times = []

    def record_request_time(_):
        request_times.append(time.monotonic())
        return nullcontext(Response(200))

    start_time = time.monotonic()
    list(
        send_paced(
            record_request_time, 50, [pa.record_batch({"delivery_id": list("abc")})] * 2
        )
    )
    assert len(request_times) == 6
    assert all(
        sent_at - start_time >= index / 50
        for index, sent_at in enumerate(request_times)
    )


@pytest.mark.parametrize(
    "url", ["http://exports.estimate.example/a", "file:///etc/hostname"]
)
def test_client_rejects_non_https_urls(url, monkeypatch):
    monkeypatch.setattr("urllib.request.getproxies", dict)
    with pytest.raises(OSError, match="unknown url type"), https_get({"url": url}):
        pass
