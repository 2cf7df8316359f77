"""mastline: a Spark engine for the weekly radio-site register.

It ingests zipped CSV exports of masts and antenna bands, derives administrative
departments from postal codes, flags antennas that are authorised but not yet live,
recovers their operator from frequency allocations, builds mast-by-operator and
per-department counts, and publishes validated, versioned snapshots.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming", "jobs"]
