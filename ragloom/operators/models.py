"""Pluggable model backends, opened once per task and called on bounded batches.

An embedder turns texts into vectors and a generator turns prompts into answers.
Both are plain picklable objects so Spark can ship them to Python workers; a real
backend would hold a client for a model service and open it in ``open()``.

The stand-ins here are deterministic, so whole jobs can be checked exactly:

* :class:`HashingEmbedder` is feature hashing (Weinberger et al., 2009) of word
  tokens into a fixed number of signed components.
* :class:`DigestGenerator` answers with a short digest of the prompt, so one wrong
  byte of context changes every later answer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

import numpy as np

_TOKEN = re.compile(r"[a-z0-9]+")


class Embedder:
    """Interface: ``name``, ``dim`` and ``embed(texts, kind)`` returning one vector per text."""

    name: str = "embedder"
    dim: int = 0
    batch_size: int = 256

    def open(self) -> None:
        """Prepare per-task resources, such as a client; called once per task."""

    def embed(self, texts: Sequence[str], kind: str = "text") -> list:
        raise NotImplementedError


class HashingEmbedder(Embedder):
    """Signed feature hashing of ``[a-z0-9]+`` tokens of the lower-cased text.

    Each token adds +1, or -1 when the ninth hex digit of md5(token) is 8 or above,
    to component ``int(first 8 hex digits of md5(token), 16) mod dim``. A text with
    no token embeds as all zeros. Queries and texts embed the same way.
    """

    def __init__(self, dim: int = 128, name: str | None = None, batch_size: int = 2048):
        self.dim = int(dim)
        self.name = name or f"hash-{self.dim}"
        self.batch_size = int(batch_size)
        self._cache: dict[str, tuple[int, int]] = {}

    def __getstate__(self):
        state = dict(self.__dict__)
        state["_cache"] = {}
        return state

    def _bucket(self, token: str) -> tuple[int, int]:
        hit = self._cache.get(token)
        if hit is None:
            digest = hashlib.md5(token.encode("utf-8")).hexdigest()
            hit = (int(digest[:8], 16) % self.dim, -1 if digest[8] >= "8" else 1)
            if len(self._cache) < 1_000_000:
                self._cache[token] = hit
        return hit

    def embed(self, texts: Sequence[str], kind: str = "text") -> list:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for row, text in enumerate(texts):
            if not text:
                continue
            if buckets := [self._bucket(token) for token in _TOKEN.findall(text.lower())]:
                places, signs = zip(*buckets)
                out[row] = np.bincount(places, signs, self.dim)
        return list(out)


class Generator:
    """Interface: ``generate(prompts)`` returning one answer per prompt."""

    name: str = "generator"
    batch_size: int = 256

    def open(self) -> None:
        """Prepare per-task resources, such as a client; called once per task."""

    def generate(self, prompts: Sequence[str]) -> list[str]:
        raise NotImplementedError


class DigestGenerator(Generator):
    """Answers ``"ans-"`` plus the first 8 hex digits of md5 of the UTF-8 prompt."""

    name = "digest"

    def __init__(self, batch_size: int = 1024):
        self.batch_size = int(batch_size)

    def generate(self, prompts: Sequence[str]) -> list[str]:
        return ["ans-" + hashlib.md5((p or "").encode("utf-8")).hexdigest()[:8] for p in prompts]


def checked_vectors(embedder: Embedder, texts: Sequence[str], kind: str = "text") -> list:
    """Embed one batch and fail if the backend returns a different number of vectors."""
    vectors = embedder.embed(list(texts), kind=kind)
    if len(vectors) != len(texts):
        raise RuntimeError(
            f"embedder {embedder.name!r} returned {len(vectors)} vectors for {len(texts)} texts"
        )
    return vectors


def checked_answers(generator: Generator, prompts: Sequence[str]) -> list[str]:
    """Generate one batch and fail if the backend returns a different number of answers."""
    answers = generator.generate(list(prompts))
    if len(answers) != len(prompts):
        raise RuntimeError(
            f"generator {generator.name!r} returned {len(answers)} answers for {len(prompts)} prompts"
        )
    return answers
