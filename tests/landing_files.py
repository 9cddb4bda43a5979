"""Test helper: lay a table of (path, line_no, line) out as real text files."""

from __future__ import annotations

import os

import pandas as pd


def write_line_files(lines: pd.DataFrame, root: str) -> None:
    for path, group in lines.sort_values(["path", "line_no"]).groupby("path"):
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(group["line"].tolist()) + "\n")
