"""HTTP clients for model servers with OpenAI-compatible chat completions and embeddings APIs.

The access token is read on each executor from a caller-specified environment variable, so it
never appears in a query plan or a log.
"""

from __future__ import annotations

import json
import os
import urllib.request
from itertools import batched

from siftline.models.embedders import Embedder, ModelEmbedder
from siftline.models.endpoints import Endpoint


def chat_endpoint(
    url: str,
    model: str,
    token_env_var: str | None = None,
    timeout: float = 60,
    **options,
) -> Endpoint:
    """Create an endpoint for the chat completions API at ``url``. ``options`` are passed to :class:`Endpoint`."""

    def complete(prompt: str, response_format: str | None) -> str:
        request = {
            "model": model,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt}],
        }
        if response_format:
            request["response_format"] = json.loads(response_format)
        return _post(url, request, token_env_var, timeout)["choices"][0]["message"][
            "content"
        ]

    return Endpoint(lambda: complete, **options)


def served_embedder(
    url: str,
    model: str,
    token_env_var: str | None = None,
    timeout: float = 60,
    texts_per_call: int = 128,
) -> Embedder:
    """Create an embedder for the embeddings API at ``url``. A failed call fails its task, which Spark then retries."""
    return ModelEmbedder(
        lambda: embedding_client(url, model, token_env_var, timeout, texts_per_call)
    )


def embedding_client(
    url: str, model: str, token_env_var: str | None, timeout: float, texts_per_call: int
):
    """Return a function that embeds a list of texts, preserving their order."""

    def embed(texts: list[str]) -> list[list[float]]:
        vectors = []
        for batch in batched(texts, texts_per_call):
            items = _post(
                url, {"model": model, "input": batch}, token_env_var, timeout
            )["data"]
            vectors += [
                item["embedding"]
                for item in sorted(items, key=lambda item: item["index"])
            ]
        return vectors

    return embed


def _post(url: str, body: dict, token_env_var: str | None, timeout: float) -> dict:
    request = urllib.request.Request(
        url, json.dumps(body).encode(), {"Content-Type": "application/json"}
    )
    if token_env_var:
        request.add_unredirected_header(
            "Authorization", f"Bearer {os.environ[token_env_var]}"
        )
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.load(response)
