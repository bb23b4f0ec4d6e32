"""rosterflow: multi-tenant event check-in data, processed as Spark jobs.

Guest lists of any layout become one canonical roster per event; desk check-ins
and walk-ins are applied in bulk; listings, searches and counts are answered for
all tenants at once; tenant scoping, account provisioning, repairs and integrity
checks run as set-at-a-time DataFrame jobs; live views are kept current from a
change log with Structured Streaming.

Every public function takes and returns DataFrames. The ``plans`` package holds
the runnable jobs of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
