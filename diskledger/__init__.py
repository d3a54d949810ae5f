"""diskledger: a Spark-native engine for storage catalogs.

The catalog is five tables (files, disks, rams, file_placements,
ram_attachments). The library offers constraint-checked bulk loads with a
status per request, capacity-checked placement, cascading deletes, and
whole-catalog answers about usage, cost, fit, exclusivity, replication and
co-location, all as DataFrame jobs.
"""

__version__ = "0.1.0"
