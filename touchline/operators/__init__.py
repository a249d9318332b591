"""Generic distributed operators with no football-specific logic.

None collects a whole group into one task, so they tolerate skew such as a hot key with a third of
the rows.
"""
