"""Chat model interface and offline implementations."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable
from itertools import chain, islice

from askframe.functions.text import WHITE_SPACE
from askframe.models.calls import CallPolicy

CompletionFunction = Callable[[str | None, int], str]

MAX_REPLY_TOKENS = 200

_PIECE = re.compile(f"[^{WHITE_SPACE}]+")


class ChatModel(ABC):
    """Base class for picklable chat model configurations."""

    model_id: str = "unnamed"
    policy: CallPolicy = CallPolicy()

    @abstractmethod
    def open(self) -> CompletionFunction:
        """Return a function that generates a completion from a prompt and a token limit. Called once per task."""


class EchoModel(ChatModel):
    """Echoes the prompt's first words, up to the token limit. Useful for testing a job without API costs."""

    model_id = "echo"
    policy = CallPolicy(first_pause_seconds=0.0)

    def open(self) -> CompletionFunction:
        return self._echo

    @staticmethod
    def _echo(prompt: str | None, max_tokens: int) -> str:
        tokens = [
            match[0] for match in islice(_PIECE.finditer(prompt or ""), max_tokens)
        ]
        if not tokens:
            raise ValueError("the prompt is empty")
        return " ".join(tokens)


class KeySentencesModel(ChatModel):
    """An offline extractive summarizer that selects the three distinct sentences sharing the most words with others."""

    model_id = "key-sentences"

    def open(self) -> CompletionFunction:
        return self._key_sentences

    @staticmethod
    def _key_sentences(prompt: str | None, _max_tokens: int) -> str:
        sentences = (
            part.strip(WHITE_SPACE) for part in re.split(r"[.!?\n]", prompt or "")
        )
        word_sets = {
            sentence: set(re.findall(r"[^\W_]+", sentence.lower()))
            for sentence in sentences
            if sentence
        }
        sentence_freq = Counter(chain.from_iterable(word_sets.values()))
        top_sentences = sorted(
            word_sets,
            key=lambda s: -sum(sentence_freq[word] > 1 for word in word_sets[s]),
        )[:3]
        return "\n".join(
            sentence for sentence in word_sets if sentence in top_sentences
        )
