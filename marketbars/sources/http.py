"""A fetch function for a live vendor API, built on the standard library's HTTP client."""

from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.parse import urljoin, urlsplit
from urllib.request import Request, urlopen

from marketbars.sources.fetch import FetchRequest, FetchResponse


@dataclass(frozen=True)
class HttpFetch:
    """Fetch URLs relative to `base_url`, using the API key of the request's lane.

    The key is sent in a header, and only to the vendor's host, so it does not leak into tables or to linked sites.
    """

    base_url: str
    keys: tuple[str, ...] = field(repr=False)
    timeout: float = 600.0
    open_url: Callable = urlopen

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("at least one API key is required")

    def __call__(self, call: FetchRequest) -> FetchResponse:
        url = urljoin(self.base_url, call.url)
        scheme, host = urlsplit(url)[:2]
        if scheme not in ("http", "https"):
            raise ValueError(f"refusing to follow a {scheme} link")
        request = Request(url, headers={"User-Agent": "marketbars"})
        if (scheme, host) == urlsplit(self.base_url)[:2]:
            request.add_unredirected_header(
                "Authorization", f"Bearer {self.keys[call.request['lane']]}"
            )
        try:
            response = self.open_url(request, timeout=self.timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return FetchResponse(
                response.status, response.read().decode(errors="replace")
            )
