"""Helpers for writing and reading directories of small text files."""

from collections.abc import Mapping
from pathlib import Path


def write_files(directory: Path | str, files: Mapping[str, str]) -> str:
    """Write `files`, a mapping of relative path to contents, and return the directory."""
    for name, text in files.items():
        path = Path(directory, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(directory)


def read_files(directory: Path | str, pattern: str = "*.csv") -> dict[str, str]:
    """Recursively read files matching `pattern` and return their contents by relative path."""
    paths = (path for path in Path(directory).rglob(pattern) if path.is_file())
    return {
        str(path.relative_to(directory)): path.read_bytes().decode() for path in paths
    }
