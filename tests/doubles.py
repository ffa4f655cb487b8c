"""Test doubles for models and readers. Calls are logged to a file because they run in other processes."""

from __future__ import annotations

import json
import time
from pathlib import Path

from askframe.models.calls import CallPolicy, CallRejectedError, RateLimitError
from askframe.models.chat import ChatModel
from askframe.models.embedders import HashingEmbedder


class CallLog:
    def __init__(self, log_dir: Path):
        self.path = log_dir / "calls.jsonl"
        self.path.touch()
        self.seen = 0

    def note(self, entry: object) -> None:
        with self.path.open("a") as file:
            file.write(json.dumps(entry) + "\n")

    def news(self) -> list:
        """Return the entries logged since the previous read."""
        lines = self.path.read_text().splitlines()
        new_lines, self.seen = lines[self.seen :], len(lines)
        return [json.loads(line) for line in new_lines]


class RecordingEmbedder(HashingEmbedder):
    """Embedder that logs every input text and fails any batch containing the text `poison`."""

    def __init__(
        self, log: CallLog, poison: str | None = None, texts_per_call: int = 10_000
    ):
        super().__init__()
        self.log = log
        self.poison = poison
        self.texts_per_call = texts_per_call
        self.policy = CallPolicy(attempts=2, first_pause_seconds=0)

    def open(self):
        embed = super().open()

        def embed_with_logging(texts):
            for text in texts.to_pylist():
                self.log.note(text)
            if self.poison and self.poison in texts.to_pylist():
                raise ConnectionError("the made-up service is down")
            return embed(texts)

        return embed_with_logging


class RecordingModel(ChatModel):
    """Chat model that logs calls, echoes the prompt's last line and fails on prompts containing `poison`."""

    def __init__(
        self,
        log: CallLog,
        poison: str | None = None,
        calls_per_task: int = 1,
        seconds: float = 0,
    ):
        self.log = log
        self.poison = poison
        self.seconds = seconds
        self.policy = CallPolicy(
            attempts=3, first_pause_seconds=0, calls_per_task=calls_per_task
        )

    def open(self):
        client_id = time.monotonic_ns()

        def complete(prompt, max_tokens):
            start_time = time.monotonic()
            time.sleep(self.seconds)
            self.log.note(
                {
                    "prompt": prompt,
                    "cap": max_tokens,
                    "client": client_id,
                    "span": [start_time, time.monotonic()],
                }
            )
            if self.poison and self.poison in prompt:
                raise TimeoutError("the made-up model timed out")
            return "re: " + prompt.splitlines()[-1]

        return complete


class FlakyEndpoint:
    """Endpoint that throttles each request once, rejects those containing `poison` and logs the texts it serves."""

    def __init__(self, log: CallLog, poison: str | None = None):
        self.log = log
        self.poison = poison
        self.throttled = set()

    def connect(self):
        return self.post

    def post(self, body):
        texts = tuple(body.get("input") or [body["messages"][0]["content"]])
        if texts not in self.throttled:
            self.throttled.add(texts)
            raise RateLimitError("throttled by the test")
        if self.poison and any(self.poison in text for text in texts):
            raise CallRejectedError("rejected by the test")
        for text in texts:
            self.log.note(text)
        return {
            "data": [
                {"index": index, "embedding": [len(text)]}
                for index, text in enumerate(texts)
            ],
            "choices": [{"message": {"content": "re: " + texts[0].splitlines()[-1]}}],
        }


def make_logging_reader(log: CallLog):
    """Return a page reader that logs the content of every file it reads."""

    def read(content: bytes) -> list[str]:
        log.note(content.decode("latin-1"))
        return content.decode().split("\f")

    return read
