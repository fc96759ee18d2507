"""Structured Streaming jobs: arriving files in, tables per micro-batch out.

Every job writes its outputs partitioned by micro-batch id and overwrites
only that batch's partition, so a micro-batch replayed after a failure
replaces its own earlier output; progress lives in the query's checkpoint
folder, so a restarted query neither loses nor repeats input files.
"""
