"""Freshness markers: skip an upstream stage whose stored month is current.

After a job writes month ``m`` of a stage table it records a marker: a hash
of what the month was built from (the listing of the input files, with sizes
and modification times, or the marker of the upstream stage) and of the
package version. A later job that needs the stage compares the marker with
the current inputs and rebuilds only when they differ. Markers are written
after the table, so a stop between the two leaves an old or missing marker
and the stage is rebuilt on the next run.
"""

from __future__ import annotations

import hashlib

from zonecast import __version__
from zonecast.plans.workspace import Workspace
from zonecast.sources.store import path_exists, read_text, write_text


def listing(ws: Workspace, path: str) -> str:
    """Files under ``path`` with their sizes and modification times."""
    sc = ws.spark.sparkContext
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return f"{path}:missing"
    files = fs.listFiles(hpath, True)
    entries = []
    while files.hasNext():
        status = files.next()
        entries.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return "\n".join(sorted(entries))


def digest(*parts: str) -> str:
    text = "\n".join([__version__, *parts])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()


def marker_path(ws: Workspace, stage: str, month: str) -> str:
    return ws.path("_markers", stage, f"month={month}")


def read_marker(ws: Workspace, stage: str, month: str) -> str | None:
    path = marker_path(ws, stage, month)
    if not path_exists(ws.spark, path):
        return None
    return read_text(ws.spark, path).strip()


def write_marker(ws: Workspace, stage: str, month: str, value: str) -> None:
    write_text(ws.spark, marker_path(ws, stage, month), value)


def trips_inputs(ws: Workspace, month: str) -> str:
    """What a month's hourly rows are built from: the trip and zone files.

    When the trip files are stored partitioned by ``source_month``, only the
    month's own folder is listed, so the check stays cheap however many
    months the dataset holds.
    """
    month_folder = f"{ws.trips_path}/source_month={month}"
    trips = month_folder if path_exists(ws.spark, month_folder) else ws.trips_path
    return digest("hourly", month, listing(ws, trips), listing(ws, ws.zones_path))


def trips_inputs_by_month(ws: Workspace, months: list[str]) -> dict[str, str]:
    """:func:`trips_inputs` of many months from one listing of the trip files."""
    trips, zones = listing(ws, ws.trips_path), listing(ws, ws.zones_path)
    files = trips.split("\n")
    found = {}
    for month in months:
        own = [f for f in files if f"/source_month={month}/" in f]
        found[month] = digest("hourly", month, "\n".join(own) or trips, zones)
    return found


def is_current(ws: Workspace, stage: str, month: str, expected: str) -> bool:
    return read_marker(ws, stage, month) == expected and ws.store.has_month(stage, month)


def outdated(ws: Workspace, stage: str, expected: dict[str, str]) -> list[str]:
    """The months of ``expected`` whose stored rows were built from something else."""
    return [month for month, value in sorted(expected.items()) if not is_current(ws, stage, month, value)]
