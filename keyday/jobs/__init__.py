"""Runnable jobs: each takes a session and the folder of raw tables.

Every job reads the raw tables it needs from ``folder`` and returns a
DataFrame (sinks write their tables first and return what they read back).
Keyword-day parameters default to the analyses' usual slice.
"""

DEFAULT_KEYWORD = "Quorvel"
DEFAULT_DAY = "2026-03-14"
