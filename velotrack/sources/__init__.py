"""Readers and writers: master CSV, landing zone, serving-table targets."""
