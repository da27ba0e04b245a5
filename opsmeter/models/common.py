"""Helpers for declaring models compactly."""

from __future__ import annotations

from opsmeter.plans.model import Edge, Field

# Display formats carried as column metadata; the client renders them.
NUMBER0 = "number:0"
NUMBER1 = "number:1"
NUMBER2 = "number:2"
NUMBER4 = "number:4"
USD2 = "currency:USD:2"
DATE_YMD = "date:yyyy-MM-dd"
DATE_MONTH = "date:MMM yyyy"


def dim(name: str, expr: str | None = None, *, needs: tuple[str, ...] = (),
        comment: str = "", display: str = "", fmt: str | None = None) -> Field:
    """A dimension; ``expr`` defaults to the fact column of the same name."""
    return Field(name, expr or name, needs, comment, display, fmt)


def measure(name: str, expr: str, *, needs: tuple[str, ...] = (),
            comment: str = "", display: str = "", fmt: str | None = NUMBER0) -> Field:
    return Field(name, expr, needs, comment, display, fmt)


def day_of(ts: str) -> str:
    """SQL for the UTC calendar date of an instant column."""
    return f"date_from_unix_date(cast(floor(unix_seconds({ts}) / 86400) as int))"


def month_of(day: str) -> str:
    """SQL for the first day of the month of a date column."""
    return f"trunc({day}, 'month')"


def workspace_edge(key: str = "workspace_id") -> Edge:
    """Snapshot lookup of the workspace name; 22 models share it."""
    return Edge("ws", "workspaces", (key,), ("workspace_id",), ("workspace_name",),
                "workspaces")


def workspace_name_dim() -> Field:
    return dim("workspace_name", "ws.workspace_name", needs=("ws",),
               display="Workspace Name",
               comment="Workspace name from the workspace snapshot.")
