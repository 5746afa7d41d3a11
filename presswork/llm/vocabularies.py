"""Tokenizer files. They are read where the job starts and travel with it, as executors may not have them."""

from __future__ import annotations

import os
from pathlib import Path


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
