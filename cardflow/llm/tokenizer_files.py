"""Helpers for locating and reading tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(path: str) -> Path:
    """Return the tokenizer file's path, resolving relative paths against ``TOKENIZER_DIR``.

    The file is read on the submitting machine and serialized with the tasks, so executors need no local copy.
    """
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` file as a JSON string."""
    return resolve_tokenizer_path(path).read_text(encoding="utf-8")
