"""Test the HTTP clients with mocked network calls. The URLs and token are dummy values."""

from __future__ import annotations

import io
import json
import urllib.request

import pytest

from siftline.models.http import chat_endpoint, embedding_client


@pytest.fixture
def server(monkeypatch):
    """Provide a function that mocks urlopen and returns the list of captured requests.

    The function takes a handler that maps a request body to a response body.
    """

    def install(handler) -> list[urllib.request.Request]:
        requests = []

        def mock_urlopen(request, timeout):
            requests.append(request)
            return io.StringIO(json.dumps(handler(json.loads(request.data))))

        monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
        return requests

    return install


def test_chat_request_includes_response_format_and_bearer_token(server, monkeypatch):
    monkeypatch.setenv("MODEL_TOKEN", "made-up")
    requests = server(
        lambda body: {
            "choices": [
                {"message": {"content": body["messages"][0]["content"].upper()}}
            ]
        }
    )
    endpoint = chat_endpoint("https://models.example/chat", "small", "MODEL_TOKEN")
    assert endpoint.answer(endpoint.connect(), [("hi", '{"type": "json_object"}')]) == [
        ("ok", "HI", None)
    ]
    assert requests[0].get_header("Authorization") == "Bearer made-up"
    assert json.loads(requests[0].data)["response_format"] == {"type": "json_object"}


def test_unexpected_response_is_retried_then_marked_failed(server):
    requests = server(lambda body: {"error": "busy"})
    endpoint = chat_endpoint(
        "https://models.example/chat", "small", attempts=2, backoff=0
    )
    assert (
        endpoint.answer(endpoint.connect(), [("hi", None)])[0].status == "failed"
        and len(requests) == 2
    )


def test_embedding_client_batches_texts_and_preserves_order(server):
    def handle_request(body: dict) -> dict:
        return {
            "data": [
                {"index": i, "embedding": [len(text)]}
                for i, text in enumerate(body["input"])
            ][::-1]
        }

    requests = server(handle_request)
    embed = embedding_client(
        "https://models.example/embeddings", "small", None, 1, texts_per_call=2
    )
    assert embed(["a", "bb", "ccc"]) == [[1], [2], [3]] and len(requests) == 2
