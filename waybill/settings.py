"""Timing configuration for sessionization and manifest matching."""

from __future__ import annotations

from dataclasses import dataclass

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


@dataclass(frozen=True)
class Timing:
    """Durations in milliseconds, and the clock a streaming job uses to measure them.

    Attributes:
        gap_ms: Maximum inactivity gap between consecutive records in a session.
        grace_ms: How long a session stays open for late records after its gap has elapsed.
        window_ms: Maximum time difference, in either direction, between a manifest and its batch's last record.
        retention_ms: How long a session stays in the store after its last record.
        lag_ms: How far a streamed message may lag behind the latest message in its partition.
        shared_clock: Close and expire using the latest time across all partitions, so idle partitions also advance.
            Only correct when the stream's partitions are read in sync.
    """

    gap_ms: int = 2 * MINUTE
    grace_ms: int = 10 * SECOND
    window_ms: int = 4 * MINUTE
    retention_ms: int = 10 * MINUTE
    lag_ms: int = 0
    shared_clock: bool = False

    def __post_init__(self) -> None:
        if self.gap_ms < 1 or self.window_ms < 1:
            raise ValueError("gap_ms and window_ms must be positive")
        if self.grace_ms < 0 or self.lag_ms < 0:
            raise ValueError("grace_ms and lag_ms must not be negative")
        if self.retention_ms <= self.close_ms:
            raise ValueError("retention_ms must exceed gap_ms + grace_ms")

    @property
    def close_ms(self) -> int:
        """Gap plus grace period. A session closes once stream time passes its last record by more than this."""
        return self.gap_ms + self.grace_ms


JOIN_TIMING = Timing()
CONSUME_TIMING = Timing(gap_ms=20 * SECOND, grace_ms=20 * SECOND)
