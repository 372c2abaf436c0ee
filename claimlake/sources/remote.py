"""The calls that tasks make to the outside: fetching a file, storing it, posting a request.

This code is sent along with the tasks, so executors need nothing beyond PySpark and PyArrow.
"""

import shutil
import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from http.client import HTTPException
from typing import Any, BinaryIO, NamedTuple
from urllib.parse import urljoin, urlsplit
from urllib.request import (
    HTTPSHandler,
    OpenerDirector,
    ProxyHandler,
    Request,
    UnknownHandler,
)

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle

from claimlake.functions.urls import ALLOWED_HOSTS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 60
MAX_REDIRECTS = 5

Row = Mapping[str, Any]


class Response(NamedTuple):
    """What a host has answered; the body is still to be read."""

    status: int
    content_type: str | None = None
    body: BinaryIO | None = None
    moved_to: str | None = None


# Makes the request that a row describes and gives the open response.
Client = Callable[[Row], AbstractContextManager[Response]]


@contextmanager
def _open(request: Request) -> Iterator[Response]:
    """Make one HTTPS request, without following a redirect."""
    opener = OpenerDirector()
    for handler in (ProxyHandler(), HTTPSHandler(), UnknownHandler()):
        opener.add_handler(handler)
    with opener.open(request, timeout=TIMEOUT_SECONDS) as reply:
        moved_to = reply.headers.get("Location") if 300 <= reply.status < 400 else None
        yield Response(reply.status, reply.headers.get("Content-Type"), reply, moved_to)


@contextmanager
def https_get(task: Row) -> Iterator[Response]:
    """The client that fetches a task's ``url``, following redirects to allowed hosts only."""
    url = task["url"]
    for _ in range(MAX_REDIRECTS + 1):
        with _open(Request(url.replace(" ", "%20"))) as response:
            if response.moved_to is None:
                yield response
                return
        target = urlsplit(url := urljoin(url, response.moved_to))
        if target.scheme != "https" or target.netloc.lower() not in ALLOWED_HOSTS:
            raise PermissionError(
                f"forbidden redirect to {target.scheme}://{target.hostname}"
            )
    raise ConnectionError("too many redirects")


def https_post(delivery: Row) -> AbstractContextManager[Response]:
    """The client that posts a delivery's JSON ``payload`` to its ``endpoint``."""
    headers = {
        "Content-Type": "application/json",
        "Idempotency-Key": delivery["delivery_id"],
    }
    return _open(Request(delivery["endpoint"], delivery["payload"].encode(), headers))


def _apply_call_to_batches(
    call: Callable[[Row], Row], results: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each row's result and ``error`` to it; a call that fails does not fail the task."""

    def attempt(row: Row) -> Row:
        try:
            return call(row)
        except (OSError, HTTPException, ValueError) as error:
            return {"error": f"{type(error).__name__}: {error}"}

    results = results.append(pa.field("error", pa.string()))
    for batch in batches:
        added = pa.RecordBatch.from_pylist(
            [attempt(row) for row in batch.to_pylist()], results
        )
        yield pa.record_batch(
            [*batch.columns, *added.columns], [*batch.schema.names, *results.names]
        )


def _write_file_atomically(files: FileSystem, path: str, body: BinaryIO) -> None:
    """Stream a body to a draft and rename that, so that no half-written file bears the name."""
    folder = path.rpartition("/")[0]
    draft = f"{folder}/.{uuid.uuid4().hex}.part"
    files.create_dir(folder)
    with files.open_output_stream(draft, compression=None) as sink:
        shutil.copyfileobj(body, sink)
    if getattr(body, "length", None):
        raise ConnectionError(f"the reply ended {body.length} bytes early")
    files.move(draft, path)


def _is_allowed_content_type(response: Response, types: Iterable[str]) -> bool:
    named = response.content_type
    return not named or named.partition(";")[0].strip().lower() in types


def copy_files(
    client: Client, root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Download each row's file to its ``location`` below ``root``, unless it is already there.

    A reply is only stored if its content type, where it names one, is among ``accepted_types``.
    """
    files, base = FileSystem.from_uri(root)

    def copy(task: Row) -> Row:
        path, result = f"{base}/{task['location']}", {}
        if files.get_file_info(path).type != FileType.File:
            with client(task) as response:
                result = {
                    "http_status": response.status,
                    "content_type": response.content_type,
                }
                if response.status != 200 or not _is_allowed_content_type(
                    response, task["accepted_types"]
                ):
                    return result
                _write_file_atomically(files, path, response.body)
        return result | {"stored_bytes": files.get_file_info(path).size}

    results = pa.schema(
        {
            "http_status": pa.int32(),
            "content_type": pa.string(),
            "stored_bytes": pa.int64(),
        }
    )
    return _apply_call_to_batches(copy, results, batches)


def send_paced(
    client: Client, per_second: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send each row's request, starting at most ``per_second`` of them in any second."""
    next_start = time.monotonic()

    def send(delivery: Row) -> Row:
        nonlocal next_start
        if (wait := next_start - time.monotonic()) > 0:
            time.sleep(wait)
        next_start = time.monotonic() + 1 / per_second
        with client(delivery) as response:
            return {"http_status": response.status}

    return _apply_call_to_batches(send, pa.schema({"http_status": pa.int32()}), batches)
