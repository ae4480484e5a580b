"""Atomic folder replacement and date-partitioned zones: ``<root>/sales/<yyyy-MM-dd>/<files>``."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import pairwise

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, explode, get, lit, regexp_extract_all

from tallyworks.sources.location import Location, TempFolder

DATASET = "sales"
DATE_PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")

Days = str | date | Iterable[str | date]


def parse_days(days: Days) -> list[date]:
    """Return sorted, distinct dates. They name folders, so only ``yyyy-MM-dd`` is accepted."""
    input_days = [days] if isinstance(days, str | date) else list(days or ())
    if not input_days:
        raise ValueError("at least one date is required")
    for day in input_days:
        if not DATE_PATTERN.fullmatch(str(day)):
            raise ValueError(f"not a date in the form yyyy-MM-dd: {day!r}")
    return sorted({date.fromisoformat(str(day)) for day in input_days})


def days_to_array(days: Iterable[date]) -> Column:
    date_strings = regexp_extract_all(
        lit(" ".join(map(str, days))), lit(DATE_PATTERN.pattern), 0
    )
    return date_strings.cast("array<date>")


def explode_days(days: Iterable[date]) -> Column:
    """Return an expression that explodes ``days`` into one ``sale_date`` row per day."""
    return explode(days_to_array(days)).alias("sale_date")


def folder_sale_date(days: Sequence[date]) -> Column:
    """Look up ``sale_date`` by using ``folder_no`` as an index into ``days`` (one folder per day)."""
    return get(days_to_array(days), col("folder_no").cast("int")).alias("sale_date")


def check_no_overlap(folders: Iterable[Location]) -> None:
    """Raise ``ValueError`` if any folder equals another or is nested inside it."""
    for outer, inner in pairwise(
        sorted(folders, key=lambda folder: folder.uri.split("/"))
    ):
        if outer.overlaps(inner):
            raise ValueError(f"the folders overlap: {outer}, {inner}")


@dataclass(frozen=True)
class AtomicFolder:
    """A folder that is replaced atomically. Supports only one writer at a time.

    The replacement is staged in a temporary folder and swapped in by renaming. The previous
    version is archived under ``<work_area>/_superseded`` for rollback.
    """

    current: Location
    work_area: Location

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> AtomicFolder:
        """Wrap ``path``, using the hidden sibling folder ``_<name>.work`` as the work area."""
        folder = Location(spark, path)
        return cls(folder, folder / f"../_{folder.name}.work")

    @property
    def _aside(self) -> Location:
        return self.work_area / f"_swapping/{DATASET}/{self.current.name}"

    def readable(self) -> Location:
        """Return the location to read, falling back to the backup during an incomplete swap."""
        return (
            self.current
            if self.current.exists() or not self._aside.exists()
            else self._aside
        )

    def draft(self) -> TempFolder:
        """Return a temporary folder on the same file system, for use in a ``with`` block."""
        return TempFolder(self.work_area / "_drafts", DATASET)

    def replace_with(self, source: Location) -> None:
        """Replace this folder with ``source``, or an empty folder if ``source`` does not exist."""
        self.settle()
        source.make_folder()
        if self.current.exists():
            _move(self.current, self._aside)
        try:
            _move(source, self.current)
        finally:
            self.settle()

    def settle(self) -> None:
        """Finalize a swap: archive the backup if the replacement is in place, else roll back."""
        if self._aside.exists():
            archive_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            archive_dir = (
                self.work_area / f"_superseded/{archive_id}/{self.current.name}"
            )
            _move(self._aside, archive_dir if self.current.exists() else self.current)


class Zone:
    """A raw or staging zone with one ``AtomicFolder`` per day and the zone root as work area."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = Location(spark, root)
        self._swapping = self.root / f"_swapping/{DATASET}"

    def days(self) -> list[date]:
        """Return the sorted dates that have a folder in this zone."""
        names = {*(self.root / DATASET).names(), *self._swapping.names()}
        return sorted(
            date.fromisoformat(name) for name in names if DATE_PATTERN.fullmatch(name)
        )

    def day(self, day: date | str) -> AtomicFolder:
        return AtomicFolder(self.root / f"{DATASET}/{day}", self.root)

    def folders(self, days: Iterable[date]) -> list[str]:
        """Return the URI to read for each of ``days``."""
        return [self.day(day).readable().uri for day in days]

    def draft(self) -> TempFolder:
        """Return a temporary folder for staging ``<day>/<files>``, for use in a ``with`` block."""
        return TempFolder(self.root / "_drafts", DATASET)

    def settle(self) -> None:
        """Complete or roll back any swaps interrupted in a previous run."""
        for interrupted_day in self._swapping.names():
            self.day(interrupted_day).settle()

    def publish(self, source: Location, days: Iterable[date]) -> None:
        """Replace each day's folder with the one under ``source``, or an empty one if missing."""
        self.settle()
        for day in sorted(days):
            self.day(day).replace_with(source / day)


def _move(source: Location, target: Location) -> None:
    (target / "..").make_folder()
    source.move_to(target)
