"""Runnable jobs: each takes a SparkSession and a folder of tables.

Every job reads the tables it needs with their declared schemas, composes
operators, and returns the result DataFrame. Jobs that change tables also
write the next version of those tables (see ``rosterflow.plans.store``).
"""
