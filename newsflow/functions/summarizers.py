"""Pluggable summarizers and the reply protocol they share.

A summarizer is a picklable object with a ``name`` and a ``summarize_batch``
method taking a list of texts and returning one reply per text.  The name stands for the model
and its settings: saved summaries are found by it.  A reply is
what a text-in/summary-out endpoint sends back: normally a JSON object (or its
text) holding ``summary_text``.  ``parse_reply`` turns any reply into
``(status, summary, error)`` without raising.

Stand-in backends need no network: ``LeadSummarizer`` returns the first words
of the text and ``ConstantSummarizer`` a fixed text.  ``EndpointSummarizer``
adapts any transport callable that posts a JSON payload and returns
``(http_status, body)``, so a hosted model plugs in without code changes.
"""

from __future__ import annotations

import json
from typing import Any, Callable


def parse_reply(reply: Any, http_status: int = 200) -> tuple[str, str | None, str | None]:
    """(status, summary, error) of one reply.

    status is 'ok' for a JSON object with a string ``summary_text``;
    'model_error' for a non-200 status; 'not_json' for text that is not one
    JSON value; 'bad_reply' for anything else (a list, even one holding such an
    object, is bad).
    """
    if http_status != 200:
        return "model_error", None, _error_text(reply, http_status)
    value = reply
    if isinstance(reply, (bytes, bytearray)):
        try:
            reply = bytes(reply).decode("utf-8")
        except UnicodeDecodeError:
            return "not_json", None, "reply is not UTF-8"
    if isinstance(reply, str):
        try:
            value = json.loads(reply, parse_constant=_not_json)
        except ValueError:
            return "not_json", None, "reply is not JSON"
    if isinstance(value, dict) and isinstance(value.get("summary_text"), str):
        return "ok", value["summary_text"], None
    return "bad_reply", None, "reply holds no string summary_text"


def _error_text(reply: Any, http_status: int) -> str:
    text = reply.decode("utf-8", "replace") if isinstance(reply, (bytes, bytearray)) else reply
    return f"HTTP {http_status}: {text}"


def _not_json(constant: str) -> None:
    """NaN and the infinities, which Python's parser would accept."""
    raise ValueError(f"{constant} is not JSON")


class LeadSummarizer:
    """Extractive stand-in: the first ``n_words`` whitespace tokens."""

    def __init__(self, n_words: int = 60, name: str | None = None):
        self.n_words = n_words
        self.name = name or f"lead_{n_words}"

    def summarize_batch(self, texts: list[str]) -> list[Any]:
        return [{"summary_text": " ".join((t or "").split()[: self.n_words])} for t in texts]


class ConstantSummarizer:
    """Returns the same summary for every text (a placeholder model)."""

    def __init__(self, text: str = "", name: str = "constant"):
        self.text = text
        self.name = name

    def summarize_batch(self, texts: list[str]) -> list[Any]:
        return [{"summary_text": self.text} for _ in texts]


class EndpointSummarizer:
    """A text-in, ``summary_text``-out model behind a transport.

    ``transport(payload: bytes) -> (http_status, body)`` posts one UTF-8 JSON
    payload ``{"inputs": text}``; the body is returned to ``parse_reply``
    together with its status.  Non-200 replies are kept as replies, not raised.
    """

    def __init__(self, transport: Callable[[bytes], tuple[int, Any]], name: str = "endpoint"):
        self.transport = transport
        self.name = name

    def summarize_batch(self, texts: list[str]) -> list[Any]:
        out = []
        for t in texts:
            status, body = self.transport(json.dumps({"inputs": t}).encode("utf-8"))
            out.append(_StatusReply(status, body))
        return out


class _StatusReply:
    """A reply carrying its own HTTP status."""

    def __init__(self, status: int, body: Any):
        self.status = status
        self.body = body


def reply_outcome(reply: Any) -> tuple[str, str | None, str | None]:
    if isinstance(reply, _StatusReply):
        return parse_reply(reply.body, reply.status)
    return parse_reply(reply)
