"""Business parameters shared by every layer.

All money is in dollars and all windows are in the units their names give.
Jobs take a ``Settings`` argument so a run can change a threshold without
touching code; the defaults are the values the analytics team reports on.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Fixed part of a phone call's cost and its per-minute part.
    cost_per_call: float = 12.50
    cost_per_minute: float = 0.75
    # A call this many hours or less after a failed digital attempt is "leakage".
    leakage_window_hours: int = 24
    # A call on the same topic this many days or less after the previous one repeats it.
    repeat_call_window_days: int = 7
    # Handle time above this many minutes makes a call high-cost.
    high_handle_time_minutes: float = 20.0
    # Default lookback of the executive reports, in days.
    lookback_days: int = 30


DEFAULT = Settings()
