"""Clients for hosted models that expose the common chat-completions and embeddings HTTP API.

The clients are lightweight and picklable; operators call them from executors, once per distinct input.
"""

import json
import os
import random
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from urllib.error import HTTPError

# Retryable HTTP status codes.
TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)


@dataclass(frozen=True)
class Endpoint:
    """An HTTP client for a hosted model.

    ``token_variable`` names the executors' environment variable that holds the bearer token, which keeps
    the token itself out of task payloads and plans.
    """

    base_url: str
    model: str
    token_variable: str | None = None
    timeout_seconds: float = 60.0
    attempts: int = 4
    first_pause_seconds: float = 1.0
    open_url: Callable = urllib.request.urlopen

    def chat(self, request: dict) -> str:
        """Send a chat request and return the text of the model's reply."""
        return self._post("chat/completions", request)["choices"][0]["message"][
            "content"
        ]

    def embed(self, texts: list[str]) -> list[list[float]]:
        """Return one embedding per text, in input order."""
        items = self._post("embeddings", {"input": texts})["data"]
        return [
            item["embedding"] for item in sorted(items, key=lambda item: item["index"])
        ]

    def _post(self, route: str, body: dict) -> dict:
        request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/{route}",
            json.dumps({"model": self.model, **body}).encode(),
            {"Content-Type": "application/json"},
        )
        if self.token_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.token_variable]}"
            )
        for attempt in range(self.attempts - 1):
            try:
                return self._send(request)
            except OSError as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code not in TRANSIENT_STATUSES
                ):
                    raise
                # Exponential backoff with jitter, so throttled executors do not all retry at the same time.
                time.sleep(
                    self.first_pause_seconds * 2**attempt * random.uniform(0.5, 1.5)
                )
        return self._send(request)

    def _send(self, request: urllib.request.Request) -> dict:
        with self.open_url(request, timeout=self.timeout_seconds) as response:
            return json.load(response)
