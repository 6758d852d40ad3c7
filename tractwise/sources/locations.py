"""Resolve source table locations from a base folder or explicit per-table paths."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableLocations:
    """Explicit file or folder ``paths`` by table name, with ``folder`` as the default location."""

    paths: Mapping[str, str] = field(default_factory=dict)
    folder: str | None = None


# A plain string is the path of the base folder.
Source = str | TableLocations


def get_explicit_path(source: Source, table: str) -> str | None:
    """Return the path explicitly configured for ``table``, if any."""
    return source.paths.get(table) if isinstance(source, TableLocations) else None


def locate(source: Source, table: str, suffix: str = ".parquet") -> str:
    """Return the table's explicit path, falling back to ``<table><suffix>`` in the base folder."""
    folder = source.folder if isinstance(source, TableLocations) else source
    if not (get_explicit_path(source, table) or folder):
        raise FileNotFoundError(f"No location was given for {table}")
    return get_explicit_path(source, table) or f"{folder}/{table}{suffix}"
