"""Registry of named language-model endpoints."""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from siftline.models import offline

# Takes a prompt and a JSON response format (or None), and returns the reply or raises.
Client = Callable[[str, "str | None"], str]
Request = tuple["str | None", "str | None"]


class ModelResponse(NamedTuple):
    """The result of one request: "ok" with a reply, "failed" with an error, or "skipped"."""

    status: str
    reply: str | None = None
    error: str | None = None


@dataclass(frozen=True)
class Endpoint:
    """Connection and retry settings for a model. ``connect`` runs once per task, on the executor.

    Each task has up to ``concurrency`` calls in flight. A call is attempted at most ``attempts`` times.
    Retries use exponential backoff with full jitter: the maximum delay starts at ``backoff`` seconds
    and doubles each time.
    """

    connect: Callable[[], Client]
    attempts: int = 3
    concurrency: int = 8
    backoff: float = 1.0

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.concurrency < 1:
            raise ValueError("attempts and concurrency must be at least 1")

    def answer(
        self, client: Client, requests: Sequence[Request]
    ) -> list[ModelResponse]:
        """Return one response per (prompt, response format). Duplicates are sent once and null prompts are skipped."""
        unique_requests = list(
            dict.fromkeys(request for request in requests if request[0] is not None)
        )
        if self.concurrency == 1:
            responses = {
                request: self._call(client, request) for request in unique_requests
            }
        else:
            with ThreadPoolExecutor(self.concurrency) as pool:
                responses = dict(
                    zip(
                        unique_requests,
                        pool.map(
                            lambda request: self._call(client, request), unique_requests
                        ),
                    )
                )
        return [
            responses.get(request, ModelResponse("skipped")) for request in requests
        ]

    def _call(self, client: Client, request: Request) -> ModelResponse:
        for attempt in range(self.attempts):
            if attempt and self.backoff:
                time.sleep(random.uniform(0, self.backoff * 2 ** (attempt - 1)))
            try:
                reply = client(*request)
                if isinstance(reply, str):
                    return ModelResponse("ok", reply)
                last_error = f"the client returned {type(reply).__name__}, not text"
            except Exception as error:
                last_error = f"{type(error).__name__}: {error}"
        return ModelResponse("failed", error=last_error)


_ENDPOINTS = {
    "rehearsal": Endpoint(offline.DryRunClient, concurrency=1, backoff=0),
    "first-line": Endpoint(lambda: offline.first_line, concurrency=1, backoff=0),
    "extractive": Endpoint(lambda: offline.quote_record, concurrency=1, backoff=0),
    "form-reader": Endpoint(lambda: offline.read_form, concurrency=1, backoff=0),
}


def register_endpoint(name: str, endpoint: Endpoint) -> None:
    """Make a model available to the operators and jobs as ``model=name``."""
    _ENDPOINTS[name] = endpoint


def get_registered_endpoints() -> dict[str, Endpoint]:
    """Return a copy of the current endpoint registry."""
    return dict(_ENDPOINTS)


def get_endpoint(name: str) -> Endpoint:
    """Return the endpoint registered as ``name``, or raise ValueError if it is unknown."""
    if name not in _ENDPOINTS:
        raise ValueError(
            f"unknown endpoint {name!r}; registered: {', '.join(sorted(_ENDPOINTS))}"
        )
    return _ENDPOINTS[name]
