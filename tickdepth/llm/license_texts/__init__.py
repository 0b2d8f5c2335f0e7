"""Full texts of common licences, each in a file named by the licence's label."""

from __future__ import annotations

from importlib import resources


def full_texts() -> dict[str, str]:
    """Labels of the licences, by full text."""
    files = (file for file in resources.files(__name__).iterdir() if file.name.endswith(".txt"))
    return {file.read_text(encoding="utf-8"): file.name.removesuffix(".txt") for file in sorted(files, key=lambda f: f.name)}
