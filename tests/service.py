"""A fake shop API that returns synthetic responses without opening network connections."""

import io
import json
import uuid
from collections.abc import Mapping
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

from tillworks.sources.http import Service

BASE_URL = "https://shop.invalid/api"


def fake_service(responses: Mapping[tuple[str, int], object], log_dir: Path) -> Service:
    """Create a service that maps (path, page) to records, raw bytes, an HTTP status or an exception.

    Unlisted pages are empty. Requests run on executors, so each is logged to a file in ``log_dir``.
    """
    log_dir.mkdir(exist_ok=True)

    def open_url(request, timeout):
        (log_dir / uuid.uuid4().hex).write_text(f"{request.full_url} {timeout}")
        url = urlsplit(request.full_url)
        response = responses.get(
            (url.path.removeprefix("/api/"), int(parse_qs(url.query)["page"][0])), []
        )
        if isinstance(response, Exception):
            raise response
        if isinstance(response, int):
            raise HTTPError(
                request.full_url, response, "failed", {}, io.BytesIO(b"try later")
            )
        body = (
            response if isinstance(response, bytes) else json.dumps(response).encode()
        )
        return addinfourl(io.BytesIO(body), {}, request.full_url, 200)

    return Service(BASE_URL, connections=2, open_url=open_url)


def read_request_log(log_dir: Path) -> list[str]:
    """Return the URL and timeout of every logged request as a sorted list."""
    return sorted(entry.read_text() for entry in log_dir.iterdir())
