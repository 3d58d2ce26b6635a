"""Scans, dimensions, landing copies, layer tables, audit log, snapshots."""
