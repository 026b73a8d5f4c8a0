"""Helpers for writing files to landing folders and inspecting a lake's storage directory."""

import os
import shutil
from pathlib import Path

from tarn.sources.database import SUPERSEDED
from tarn.sources.lake import Lake


def write_delivery(folder, file_name, content: bytes, day: int = 1):
    """Write or overwrite a file without a timestamp prefix, deriving its modification time from `day`."""
    (folder / file_name).write_bytes(content)
    os.utime(folder / file_name, (1_600_000_000 + day * 86_400,) * 2)


def timestamped_name(file_name, day, file_id, month=3):
    return f"2021-{month:02}-{day:02}T000000.000000Z~{file_id}~{file_name}"


def list_active_folders(lake):
    """List the lake's folders, excluding superseded data."""
    folder_names = {
        path.name
        for path in Path(lake.path.removeprefix("file:")).iterdir()
        if path.is_dir()
    }
    return sorted(folder_names - {SUPERSEDED})


def superseded(lake):
    """Return the names of tables with retained superseded data, oldest first."""
    return [path.rpartition("~")[2] for path in lake.superseded()]


def reopen_with_empty_catalog(lake, tmp_path):
    """Copy the lake's files and open the copy with no existing catalog entries."""
    return Lake.open(
        lake.spark,
        str(shutil.copytree(lake.path.removeprefix("file:"), tmp_path / "it's a copy")),
    )
