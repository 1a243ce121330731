"""Reports. Each is a function of a session and a data folder, which may hold exports or a loaded store.

Reports that look back in time take an ``as_of`` date; none reads the clock. Figures round with halves
away from zero. One-to-many branches are summed per key before they are joined, so that a busy agent,
listing or lease never multiplies rows.
"""
