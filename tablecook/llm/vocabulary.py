"""Locate public tokenizer files. They are read once on the driver and shipped with the tasks."""

from __future__ import annotations

import os
from pathlib import Path

from tablecook.errors import SettingError


def resolve_tokenizer_path(name: str | Path) -> Path:
    """Return ``name`` if it is an absolute path; otherwise resolve it relative to ``TOKENIZER_DIR``."""
    path = Path(os.environ.get("TOKENIZER_DIR", "")) / name
    if not path.is_file():
        raise SettingError(
            f"there is no tokenizer file {path}; give its full path or set TOKENIZER_DIR"
        )
    return path
